"""Caching wrapper that runs a byte-level ``tokenizers`` tokenizer once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from starlot.llm import batches, segments

MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 4 << 10


class WordTokenizer:
    """Produces the same ids as running ``tokenizers`` on the full text, without special tokens.

    With the standard byte-level pre-tokenizer, texts are split into ``segments`` and each
    segment's token ids are cached. Any other tokenizer receives each text unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        can_split = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._cut = segments.cut if can_split else segments.whole
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts`` and each text's offset into it."""
        words = self._cut(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses[chunk])
            for chunk in batches.slice_by_bytes(misses, _BYTES_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return batches.lists(pa.array(encoding.ids, pa.int32()), lengths)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

"""Byte-level byte-pair encoding (BPE) and decoding using Spark higher-order functions.

Each task splits a batch of documents into words and dictionary-encodes them. Spark then applies the
ranked merges to the bytes of each distinct word and concatenates the token ids for each document.
There is no shuffle, so frequent words cannot cause data skew.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.llm import batches, corpus, segments
from starlot.llm.corpus import let

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 32 << 20
# Merging in SQL is quadratic in word length. Longer words use an equivalent heap-based merge.
MAX_SQL_WORD_BYTES = 256

_PORTION_BYTES = 2 << 20
_SPLIT_BYTES = 64 << 10
_RANK_BUCKETS = 1 << 15
_START_BITS = (MAX_SQL_WORD_BYTES + 1).bit_length()
_NO_RANK = (1 << 31 - _START_BITS) - 1
_BATCH_SCHEMA = """words array<struct<bytes binary, ids array<int>>>,
    portions array<array<struct<doc_id long, word_numbers array<int>>>>"""

Ranks = Mapping[bytes, int]
Pieces = Sequence[bytes | None]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a local file with one base64-encoded piece and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize the full text of each row in ``docs``, returning ``doc_id`` and ``token_ids``.

    Each match of ``pattern`` is a word. A word in the vocabulary becomes a single token. Otherwise,
    the adjacent pair that forms the lowest-ranked piece is merged, leftmost first on ties, until no
    pair can be merged. There are no special tokens.

    Null or empty text produces no tokens, and there is no length limit on texts or words. Duplicate
    rows and null ids are preserved, extra columns are ignored, and empty input gives empty output.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    if max(ranks.values()) >= _NO_RANK:
        raise ValueError(f"ranks must be below {_NO_RANK}")

    def pretokenize(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_by_bytes(batch["text"], BATCH_BYTES):
                encoded_batch = _dictionary_encode_words(
                    batch[row_slice], pattern, ranks
                )
                # Arrow would otherwise hold its working memory while Spark applies the merges.
                pa.default_memory_pool().release_unused()
                yield encoded_batch

    def encode_words(rank_map: Column) -> Column:
        def get_rank(piece: Column) -> Column:
            return let(
                lambda x: rank_map[F.crc32(x).bitwiseAND(_RANK_BUCKETS - 1)][x], piece
            )

        return F.transform(
            "words",
            lambda word: F.coalesce(word.ids, _encode_word(word.bytes, get_rank)),
        )

    def assemble_document(document: Column) -> Column:
        ids = F.flatten(
            F.transform(document.word_numbers, lambda i: F.col("ids_by_word")[i])
        )
        return F.struct(document.doc_id.alias("doc_id"), ids.alias("token_ids"))

    return (
        corpus.select_text_columns(docs)
        .mapInArrow(pretokenize, _BATCH_SCHEMA)
        .withColumn(
            "rank_map", _as_scalar_subquery(docs.sparkSession, _rank_map(ranks))
        )
        .select(let(encode_words, F.col("rank_map")).alias("ids_by_word"), "portions")
        .select("ids_by_word", F.explode("portions").alias("documents"))
        .select(F.inline(F.transform("documents", assemble_document)))
    )


def decode(token_ids: Column | str, ranks: Ranks | Column) -> Column:
    """Decode ``token_ids`` to bytes. Null input returns null; an unknown id raises an error.

    For a large vocabulary, prefer a column built with ``ranks_to_pieces`` and ``with_pieces``.
    """
    return concatenate(
        token_ids, ranks if isinstance(ranks, Column) else ranks_to_pieces(ranks)
    )


def ranks_to_pieces(ranks: Ranks) -> Pieces:
    """Return the pieces indexed by rank, starting at 0, with None for unused ranks."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    return [pieces.get(rank) for rank in range(max(pieces) + 1)]


def with_pieces(df: DataFrame, **pieces: Pieces) -> DataFrame:
    """Add each ``pieces`` list as a column for ``concatenate``, keeping it out of the plan string.

    Reference each column only once, in the next ``select``, so it is shared and not copied per row.
    """
    spark = df.sparkSession
    return df.withColumns(
        {
            name: _as_scalar_subquery(spark, _piece_table(vocab))
            for name, vocab in pieces.items()
        }
    )


def concatenate(indices: Column | str, pieces: Pieces | Column) -> Column:
    """Concatenate the ``pieces`` selected by an array of ``indices`` into one binary value."""
    table = pieces if isinstance(pieces, Column) else _piece_table(pieces)
    unknown_id_error = F.raise_error("a token id is not in the vocabulary")
    selected = F.transform(
        indices, lambda index: F.coalesce(F.get(table, index), unknown_id_error)
    )
    return F.array_join(selected, "").cast("binary")


def _piece_table(pieces: Pieces) -> Column:
    encoded = [piece and base64.b64encode(piece).decode() for piece in pieces]
    # Only strings can be concatenated in linear time. Casting to string and back is lossless.
    return _large_literal(encoded, "array<binary>").cast("array<string>")


def _rank_map(ranks: Ranks) -> Column:
    """Map Latin-1-decoded pieces to ranks, in hash buckets because Spark map lookups are linear."""
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        buckets[zlib.crc32(key.encode()) % _RANK_BUCKETS][key] = rank
    return _large_literal(buckets, "array<map<string, int>>")


def _large_literal(value: list, kind: str) -> Column:
    """Build a large literal that is sent to the JVM in one call and constant-folded once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _as_scalar_subquery(spark: SparkSession, constant: Column) -> Column:
    """Wrap a constant in a subquery, since Spark inlines literals in the plan strings it retains."""
    return spark.sql("VALUES (0)").select(constant.alias("constant")).scalar()


def _encode_word(word_bytes: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Encode one word as token ids.

    The state holds one bit-packed integer per part, plus an end-of-word sentinel. The low bits store
    the part's start position, and the high bits store the rank of merging it with the next part. The
    minimum therefore identifies the next merge, which removes one entry and updates the previous two.
    """

    def apply_merges(word: Column) -> Column:
        def get_start(part: Column) -> Column:
            return part.bitwiseAND((1 << _START_BITS) - 1)

        def get_span_rank(start: Column, end: Column) -> Column:
            return get_rank(F.substring(word, start, end - start))

        def pack_part(start: Column, rank: Column) -> Column:
            return F.shiftleft(
                F.coalesce(rank, F.lit(_NO_RANK)), _START_BITS
            ).bitwiseOR(start)

        def merge_best_pair(parts: Column, _: Column) -> Column:
            def merge_at(right: Column) -> Column:
                def update_rank(part: Column, i: Column) -> Column:
                    rank = get_span_rank(
                        get_start(part), get_start(F.get(parts, i + 3))
                    )
                    return _if(
                        (i < right) & (i >= right - 2),
                        pack_part(get_start(part), rank),
                        part,
                    )

                merged = F.transform(F.array_remove(parts, parts[right]), update_rank)
                return _if(parts[right - 1] < _NO_RANK << _START_BITS, merged, parts)

            return let(
                merge_at, F.array_position(parts, F.array_min(parts)).cast("int")
            )

        def to_token_ids(parts: Column) -> Column:
            ends = F.array_remove(parts, parts[0])
            return F.transform(
                ends, lambda end, i: get_span_rank(get_start(parts[i]), get_start(end))
            )

        size = F.octet_length(word_bytes)
        initial_parts = F.transform(
            F.sequence(F.lit(1), size + 1),
            lambda i: pack_part(
                i, _if(i < size, get_rank(F.substring(word, i, 2)), F.lit(None))
            ),
        )
        merged = F.aggregate(
            F.array_repeat(F.lit(0), size - 2),
            initial_parts,
            merge_best_pair,
            to_token_ids,
        )
        return _if(get_rank(word).isNull(), merged, F.array(get_rank(word)))

    return let(apply_merges, F.decode(word_bytes, "ISO-8859-1"))


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    return F.call_function("if", condition, then, otherwise)


def _dictionary_encode_words(
    batch: pa.RecordBatch, pattern: str, ranks: Ranks
) -> pa.RecordBatch:
    """Return a single row with the batch's distinct words and each document's word indices.

    Documents are grouped into chunks so that Spark holds the tokens of only a few at a time.
    """
    chunks = [
        batch[row_slice]
        for row_slice in batches.slice_by_bytes(batch["text"], _PORTION_BYTES)
    ]
    segment_fn = segments.cut if pattern == SPLIT_PATTERN else segments.whole
    segmented = [segment_fn(chunk["text"]) for chunk in chunks]
    encoded = (
        pa.chunked_array([x.values for x in segmented])
        .dictionary_encode()
        .combine_chunks()
    )
    words, indices_by_segment = _split(encoded.dictionary, pattern)

    documents, offset = [], 0
    for chunk, texts in zip(chunks, segmented):
        indices = indices_by_segment.take(
            encoded.indices.slice(offset, len(texts.values))
        )
        indices_by_doc = pa.ListArray.from_arrays(
            indices.offsets.take(texts.offsets), indices.values
        )
        fields = [chunk["doc_id"], indices_by_doc]
        documents.append(pa.StructArray.from_arrays(fields, ["doc_id", "word_numbers"]))
        offset += len(texts.values)

    columns = [
        pa.StructArray.from_arrays(
            [words, _encode_long_words(words, ranks)], ["bytes", "ids"]
        ),
        batches.lists(pa.concat_arrays(documents), list(map(len, documents))),
    ]
    return pa.record_batch(
        [batches.lists(x, [len(x)]) for x in columns], ["words", "portions"]
    )


def _split(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Split ``texts`` and return the distinct words as bytes, plus each text's word indices."""
    find_words = regex.compile(pattern).findall
    chunks = [
        texts[row_slice] for row_slice in batches.slice_by_bytes(texts, _SPLIT_BYTES)
    ]
    list_type = pa.list_(pa.string())
    matches = [
        pa.array(list(map(find_words, chunk.to_pylist())), list_type)
        for chunk in chunks
    ]
    words_by_text = pa.chunked_array(matches, list_type).combine_chunks()
    encoded = words_by_text.values.dictionary_encode()
    word_indices = pa.ListArray.from_arrays(words_by_text.offsets, encoded.indices)
    return encoded.dictionary.cast(pa.binary()), word_indices


def _encode_long_words(words: pa.Array, ranks: Ranks) -> pa.Array:
    """Return token ids for words longer than ``MAX_SQL_WORD_BYTES``, and null for the rest."""
    ids = [None] * len(words)
    for index in pc.indices_nonzero(
        pc.greater(pc.binary_length(words), MAX_SQL_WORD_BYTES)
    ).to_pylist():
        ids[index] = _merge_long_word(words[index].as_py(), ranks)
    return pa.array(ids, pa.list_(pa.int32()))


def _merge_long_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word in O(n log n). Parts form a doubly linked list indexed by start offset."""
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))

    def get_pair_rank(start: int) -> int | None:
        has_next = start >= 0 and start < ends[start] < size
        return ranks.get(word[start : ends[ends[start]]]) if has_next else None

    def push_candidate(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], 0
            prev_starts[ends[start]] = start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]

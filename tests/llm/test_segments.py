import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starlot.llm import bpe, segments
from starlot.llm.word_tokenizer import WordTokenizer


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("  \n\t\xa0asZ'.,1é😀", max_size=12), min_size=1, max_size=6))
@example(["skipped", "ends in spaces  ", "next"])
def test_segmentation_preserves_word_boundaries(texts):
    split = regex.compile(bpe.SPLIT_PATTERN).findall
    segmented_texts = segments.cut(pa.array(texts)[1:]).to_pylist()
    words = [
        [word for segment in text for word in split(segment)]
        for text in segmented_texts
    ]
    assert words == [split(text) for text in texts[1:]]


def test_token_ids_are_independent_of_next_text_in_batch():
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ids, offsets = WordTokenizer(tokenizer.to_str()).encode(pa.array(["a  ", "a"]))
    assert (ids.tolist(), offsets.tolist()) == ([0, 2, 0], [0, 2, 3])

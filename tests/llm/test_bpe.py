import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from starlot.llm import bpe, queries
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, rows, ranks):
    encoded = bpe.encode(with_conflicting_columns(frame(spark, rows)), ranks)
    actual = encoded.withColumn("decoded", bpe.decode("token_ids", ranks)).collect()
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    texts = [row["text"] or "" for row in rows]
    expected = [
        (row["doc_id"], encode(text), text.encode()) for row, text in zip(rows, texts)
    ]
    assert list(map(tuple, actual)) == expected


@pytest.mark.parametrize("data", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.token_round_trip])
def test_digests_match_tiktoken(query, data, result):
    encoding = make_tiktoken_encoding(
        bpe.read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for row in read_table_rows(result.folder, "documents"):
        text = row["text"] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = [sha256(value).hexdigest() for value in (ids, text.encode())]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(result.rows, expected)


def test_multilingual_vocabulary_round_trips_edge_cases_and_any_word_length(spark):
    ranks = bpe.read_ranks(queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(0)
    lengths = [
        *range(1, 40),
        *range(bpe.MAX_SQL_WORD_BYTES - 1, bpe.MAX_SQL_WORD_BYTES + 2),
        5000,
    ]
    alphabets = ["etaoinshr", "ab", "-=", "аеинот", "的一是了😀", " \n'sé1"]
    texts = [
        "".join(rng.choices(letters, k=n)) for letters in alphabets for n in lengths
    ]
    assert_round_trip(spark, make_edge_case_documents() + documents(texts), ranks)


def test_handles_tokens_ranked_before_their_subtokens_or_without_subtokens(spark):
    ranks = {
        **BYTE_RANKS,
        b"aab": 256,
        b"aaaa": 257,
        b"aa": 258,
        b"ba": 259,
        b"bbb": 260,
    }
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab", k=n)) for n in [*range(30), 300]]
    assert_round_trip(spark, documents([*texts, "bbb", "bbbb"]), ranks)


def test_round_trips_trailing_spaces_and_empty_texts(spark):
    ranks = {**BYTE_RANKS, b"  ": 256}
    assert_round_trip(spark, documents(["a  ", "b"] * 20), ranks)
    assert_round_trip(spark, documents(["", None]), ranks)


def test_custom_split_pattern_allows_merges_across_default_boundaries(spark):
    encoded = bpe.encode(
        frame(spark, documents(["a b;a"])), {**BYTE_RANKS, b"a ": 256}, "[^;]+|;"
    )
    assert encoded.first().token_ids == [256, *b"b;a"]


def test_dictionary_indices_are_consistent_across_batch_chunks(monkeypatch):
    monkeypatch.setattr(bpe, "_PORTION_BYTES", 300)
    texts = [text for seed in range(20) for text in (prose(seed, 10 * seed), "")]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (row,) = bpe._dictionary_encode_words(
        batch, bpe.SPLIT_PATTERN, BYTE_RANKS
    ).to_pylist()
    words = [word["bytes"].decode() for word in row["words"]]
    actual = [
        [words[n] for n in doc["word_numbers"]]
        for chunk in row["portions"]
        for doc in chunk
    ]
    assert len(row["portions"]) > 10 and len(set(words)) == len(words)
    assert actual == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.sql("SELECT array(1, 256) AS ids").select(
            bpe.decode("ids", BYTE_RANKS)
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(frame(spark, []), {b"a": 0})


def test_encoding_needs_no_shuffle(spark):
    assert "Exchange" not in get_query_plan(
        bpe.encode(frame(spark, documents(["a"])), BYTE_RANKS)
    )


def test_vocabulary_is_not_inlined_in_plan_or_copied_into_rows(spark):
    plan = get_query_plan(queries.tokens_with_digests(frame(spark, documents(["a"]))))
    assert len(plan) < 100_000
    assert not regex.search(r"AS (rank_map|id_bytes|pieces)#", plan)

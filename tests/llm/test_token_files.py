import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlot.llm import queries, rans, token_files, word_tokenizer
from tests.llm.support import (
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BYTE_LEVEL_TOKENIZER_FILE = queries.get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(
    texts, tokenizer_path=BYTE_LEVEL_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_skewed_ids(size: int) -> tuple[np.ndarray, rans.Coder]:
    ids = np.random.default_rng(0).zipf(1.3, size) % 70_000
    return ids, rans.Coder(rans.scale_counts(np.bincount(ids, minlength=70_000)))


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.token_file_contents])
def test_token_files_match_reference_ids_in_document_order(query, data, result):
    docs = sorted(
        read_table_rows(result.folder, "documents"), key=lambda row: row["doc_id"]
    )
    expected, offset = [], 0
    for row, ids in zip(docs, reference_token_ids(row["text"] for row in docs)):
        ids_with_eos = np.array([*ids, 0], "<u4")
        expected.append(
            (row["doc_id"], offset, len(ids_with_eos), zlib.crc32(ids_with_eos))
        )
        offset += len(ids_with_eos)
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("size", [0, 1, 256, 257, 5000, 300_001])
def test_block_decodes_in_full_and_from_any_checkpoint(size):
    ids, coder = make_skewed_ids(size)
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    assert np.array_equal(
        coder.decode(block, size // 3, size // 2), ids[size // 3 : size // 2]
    )


def test_encoded_block_size_is_near_entropy_bound():
    ids, coder = make_skewed_ids(500_000)
    probabilities = np.bincount(ids)[ids] / len(ids)
    assert len(coder.encode(ids)) < 1.08 * -np.log2(probabilities).sum() / 8


def test_single_symbol_corpus_round_trips():
    coder = rans.Coder(rans.scale_counts(np.array([0, 9])))
    ids = np.ones(3000, int)
    assert np.array_equal(coder.decode(coder.encode(ids)), ids)
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(ids - 1)


def test_corruption_is_detected_and_other_segments_still_decode():
    ids, coder = make_skewed_ids(20_000)
    block = coder.encode(ids)
    # Simulate corruption by flipping a byte or truncating the block.
    flipped = block[:-200] + bytes([block[-200] ^ 255]) + block[-199:]
    for corrupted in (flipped, block[:-400], block[:-1], block[:10]):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(corrupted)
    with pytest.raises(rans.CorruptBlockError, match="frequency table"):
        make_skewed_ids(9)[1].decode(block)
    assert np.array_equal(coder.decode(flipped, 0, 10_000), ids[:10_000])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(" \n\t  \x85\x1c'sdaé漢1.😀"), min_size=60))
def test_splitting_texts_into_words_preserves_token_ids(texts):
    ids, offsets = word_tokenizer.WordTokenizer(
        Path(BYTE_LEVEL_TOKENIZER_FILE).read_text()
    ).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_cached_and_evicted_words_get_the_same_ids(name, cache_bytes, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "MAX_CACHE_BYTES", cache_bytes)
    path = queries.get_tokenizer_path(name)
    texts = [prose(1), prose(2), prose(1), ""]
    tokenizer = word_tokenizer.WordTokenizer(Path(path).read_text())
    assert [
        tokenizer.encode(pa.array([x]))[0].tolist() for x in texts
    ] == reference_token_ids(texts, path)


def test_edge_case_rows_round_trip_across_blocks_and_part_files(wide_spark, tmp_path):
    rows = make_edge_case_documents()
    path = str(tmp_path / "tokens")
    docs = with_conflicting_columns(frame(wide_spark, rows))
    token_files.write_tokens(
        docs, path, BYTE_LEVEL_TOKENIZER_FILE, end_id=70_000, block_tokens=100
    )
    stored = token_files.read_tokens(wide_spark, path).orderBy("start").collect()
    ids_per_doc = reference_token_ids(row["text"] for row in rows)
    expected = [
        (row["doc_id"], *token_ids, 70_000) for row, token_ids in zip(rows, ids_per_doc)
    ]
    assert_same_rows([(row.doc_id, *row.token_ids) for row in stored], expected)
    assert [x.doc_id for x in stored] == [
        None,
        None,
        *sorted(x.doc_id for x in stored[2:]),
    ]
    assert [x.start for x in stored] == [
        0,
        *[x.start + len(x.token_ids) for x in stored[:-1]],
    ]

"""Store a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

Token ids are encoded in independent rANS blocks (see ``rans``) that share one corpus-wide
frequency table. Parquet is the container format, so the files are splittable, work on any file
system Spark supports, and are committed exactly once even if a task runs twice:

    frequencies/  the shared frequency table: one row per token id in use
    blocks/       one row per block: encoded bytes, document ids and lengths, offset in partition
    parts/        the starting token offset of each partition; written last as a completion marker
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlot import files
from starlot.llm import batches, corpus, rans
from starlot.llm.word_tokenizer import WordTokenizer
from starlot.operators.joins import lookup_join
from starlot.scratch import staged, temporary_stages

BLOCK_TOKENS = 2 << 20

_TEXT_BATCH_BYTES = 4 << 20
_SCHEMAS = {
    "frequencies": "token_id long, frequency long",
    "blocks": """part long, start_in_part long, n_tokens long,
        doc_ids array<long>, doc_tokens array<long>, block binary""",
    "parts": "part long, part_start long",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to the new directory ``path``.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file. No special tokens are added, and
    special-token strings in the input are treated as plain text. Documents are never split across
    blocks, so a very long document makes its block exceed ``block_tokens``.

    Null or empty text is stored as just ``end_id``. Rows are not deduplicated. Null document ids
    sort first, and rows with the same id are ordered by a hash of their tokens. Extra columns are
    ignored, and empty input produces a corpus with no blocks.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    with temporary_stages(spark):
        tokens = staged(
            _tokenize(docs, definition, end_id, vocab_size), compression="zstd"
        )
        frequencies = rans.scale_counts(_count_ids(tokens, vocab_size))
        used_ids = np.flatnonzero(frequencies)
        _write_single_file(
            spark,
            path,
            "frequencies",
            token_id=used_ids,
            frequency=frequencies[used_ids],
        )
        blocks = _encode_blocks(tokens, frequencies, block_tokens)
        blocks.write.parquet(f"{path}/blocks", compression="none")

    # Small enough to collect: one row per shuffle partition.
    parts = (
        _read(spark, path, "blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts = parts.toArrow().sort_by("part")
    offsets = batches.offsets(parts["n_tokens"].to_numpy())[:-1]
    _write_single_file(spark, path, "parts", part=parts["part"], part_start=offsets)


def read_tokens(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and ``start`` (its global token offset).

    Token ids are returned as an array or, if ``packed``, as a binary value of little-endian 32-bit
    integers. Blocks are decoded in parallel. A checksum mismatch fails the job.
    """
    frequency_table = _read(spark, path, "frequencies").toArrow()
    frequencies = _to_dense_array(
        frequency_table["token_id"], frequency_table["frequency"]
    )
    split_ids, ids_type = (
        (_pack_ids, "binary") if packed else (batches.lists, "array<int>")
    )

    def decode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(frequencies)
        for batch in record_batches:
            for row in batches.each(batch.to_struct_array()):
                block_start = row["part_start"] + row["start_in_part"]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": block_start + batches.offsets(row["doc_tokens"])[:-1],
                    "token_ids": split_ids(
                        coder.decode(row["block"]), row["doc_tokens"]
                    ),
                }
                yield pa.record_batch(columns)

    blocks = lookup_join(
        _read(spark, path, "blocks"), _read(spark, path, "parts"), ["part"]
    )
    return blocks.mapInArrow(decode, f"doc_id long, start long, token_ids {ids_type}")


def _tokenize(
    docs: DataFrame, definition: str, end_id: int, vocab_size: int
) -> DataFrame:
    """Tokenize each document into ``ids``, packed in the smallest dtype for ``vocab_size``."""
    id_dtype = np.min_scalar_type(vocab_size)
    # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in worker_state.value:
            worker_state.value["tokenizer"] = WordTokenizer(
                worker_state.value["definition"]
            )
        tokenizer = worker_state.value["tokenizer"]
        for batch in record_batches:
            for rows in batches.slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][rows])
                terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
                packed = _pack_ids(terminated_ids, np.diff(offsets) + 1)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": packed})

    tokens = corpus.select_text_columns(docs).mapInArrow(
        tokenize, "doc_id long, ids binary"
    )
    # Tiebreakers let range partitioning split rows that share a doc_id or are exact duplicates.
    tiebreakers = {
        "ids_hash": F.xxhash64("ids"),
        "row_no": F.monotonically_increasing_id(),
    }
    return tokens.withColumns(tiebreakers)


def _count_ids(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""
    id_dtype = np.min_scalar_type(vocab_size)

    def count(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in record_batches:
            for rows in batches.slice_by_bytes(batch["ids"], BLOCK_TOKENS):
                counts += np.bincount(
                    _unpack_ids(batch["ids"][rows], id_dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count, "token_id long, n long")
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    return _to_dense_array(totals["token_id"], totals["n"], vocab_size)


def _encode_blocks(
    tokens: DataFrame, frequencies: np.ndarray, block_tokens: int
) -> DataFrame:
    id_dtype = np.min_scalar_type(len(frequencies))

    def encode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, offset = rans.Coder(frequencies), 0
        for batch in record_batches:
            for rows in batches.slice_by_bytes(
                batch["ids"], block_tokens * id_dtype.itemsize
            ):
                ids = _unpack_ids(batch["ids"][rows], id_dtype)
                byte_sizes = (
                    pc.binary_length(batch["ids"][rows]).to_numpy().astype(np.int64)
                )
                columns = {
                    "part": [TaskContext.get().partitionId()],
                    "start_in_part": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": batches.lists(batch["doc_id"][rows], [len(byte_sizes)]),
                    "doc_tokens": batches.lists(
                        byte_sizes // id_dtype.itemsize, [len(byte_sizes)]
                    ),
                    "block": [coder.encode(ids)],
                }
                yield pa.record_batch(columns)
                offset += len(ids)

    sort_keys = ["doc_id", "ids_hash", "row_no"]
    sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_tokens.select("doc_id", "ids").mapInArrow(encode, _SCHEMAS["blocks"])


def _pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack ``ids`` into a binary array with one value per entry in ``lengths``."""
    byte_offsets = (batches.offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_ids(packed: pa.Array, id_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), id_dtype)


def _to_dense_array(
    ids: pa.ChunkedArray, values: pa.ChunkedArray, min_size: int = 0
) -> np.ndarray:
    dense = np.zeros(max(min_size, ids.to_numpy().max(initial=0) + 1), np.int64)
    dense[ids.to_numpy()] = values.to_numpy()
    return dense


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(files.literal(f"{path}/{name}"))


def _write_single_file(spark: SparkSession, path: str, name: str, **columns) -> None:
    df = spark.createDataFrame(pa.table(columns), _SCHEMAS[name])
    df.coalesce(1).write.parquet(f"{path}/{name}")

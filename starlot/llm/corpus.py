"""Shared helpers for corpus operators: text normalization, word splitting and document keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.frames import ensure_min_parallelism
from starlot.operators import bloom
from starlot.operators.joins import equi_join

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite document key, so that rows with the same id but different text remain distinct.
KEY_COLUMNS = ("doc_id", "text_hash")
# Caps the Bloom filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOOM_BLOCKS = 1 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with enough partitions to use every core."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_parallelism(df, df.columns[0])


def text(column: str = "text") -> Column:
    """Normalize a text column: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_hash() -> Column:
    return F.xxhash64(text())


def key() -> list[Column]:
    """Return the column expressions for ``KEY_COLUMNS``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
    ]


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text().alias("text")
    )


def words(text_col: Column) -> Column:
    return F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0)


def word_count(text_col: Column) -> Column:
    return F.size(words(text_col))


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once per row even if used inside a lambda."""
    if len(values) == 1:
        # Aggregating an empty array passes the initial value directly to the finish function.
        return F.aggregate(
            F.array(), *values, lambda acc, _: acc, lambda acc: body(acc)
        )
    names = [f"value_{index}" for index in range(len(values))]
    bindings = F.struct(*[value.alias(name) for value, name in zip(values, names)])
    return let(lambda row: body(*[row[name] for name in names]), bindings)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so they pass through an operator unchanged."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Undo ``pack_row``, optionally replacing ``text`` and updating ``n_chars`` where it changed."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    if text is not None:
        for name, new_value in (("text", text), ("n_chars", F.length(text))):
            if name in columns:
                data_type = df.schema["row"].dataType[name].dataType
                is_changed = text != F.col("row.text")
                columns[name] = F.when(is_changed, new_value.cast(data_type)).otherwise(
                    columns[name]
                )
    return df.select(*[value.alias(name) for name, value in columns.items()])


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, which is false only if the row's key is absent from ``keys_df``.

    ``keys_df`` should already be materialized. ``df`` is not shuffled, and the size of the broadcast
    Bloom filter is bounded by ``MAX_BLOOM_BLOCKS``.
    """
    block_count = min(bloom.required_block_count(keys_df.count()), MAX_BLOOM_BLOCKS)
    blocks = F.broadcast(bloom.build(keys_df, on, block_count))
    return bloom.probe(df, on, blocks, block_count, "may_match")


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Pack ``docs`` and split into definite non-matches and candidates left-joined to ``findings``.

    ``findings`` should be materialized and have at most one row per ``KEY_COLUMNS`` key. Only the
    candidates' texts are shuffled.
    """
    flagged_df = flag_possible_matches(
        docs.select(pack_row(), *key()), findings, KEY_COLUMNS
    )
    candidates = equi_join(
        flagged_df.filter("may_match"), findings, KEY_COLUMNS, "left", null_safe=True
    )
    return flagged_df.filter("NOT may_match"), candidates

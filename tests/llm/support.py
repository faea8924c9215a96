"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block cell classes count end fingerprint group host ids kept lot may_match out quality
    row rows score shard size slot spans start target term text_hash vector words""".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate one line of random sentences, different for each ``seed``."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "two\nwords ",
    "É é İ ß   no break   wide line \x1c \x85 \x00 end.",
    "漢字 かな 😀😀 👩‍👩‍👧 é it's we'll I'M 12345 3.14   \n\n  spaced  ",
    "<|endoftext|> is plain text here, as are # * $ % & | < >.",
    "again " * 40,
    "a" * 30_000,
    "7" * 30_000,
    "\n".join(prose(seed, 300) for seed in range(900, 1000)),
    prose(1),
    prose(1),
    f"{prose(2)}\n\n{prose(3)}\n{prose(2)}\n\n",
]


def documents(
    texts: Iterable[str | None], sources: tuple = ("a", "B", None, "é")
) -> list[dict]:
    return [
        {
            "doc_id": 7 * index - 20,
            "text": text,
            "lang": None if index % 3 else "en",
            "source": sources[index % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for index, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return documents with edge-case texts, duplicate rows, an id with two texts and null ids."""
    rows = documents([*EDGE_CASE_TEXTS, prose(4), prose(5)])
    return [
        *rows,
        rows[-1],
        rows[-1],
        {**rows[-2], "text": prose(6), "n_chars": len(prose(6))},
        {**rows[-2], "doc_id": None, "text": prose(7), "n_chars": len(prose(7))},
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]


def frame(spark: SparkSession, rows: list[dict], table: str = "documents") -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)

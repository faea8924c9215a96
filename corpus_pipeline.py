"""Five-stage pipeline that turns raw documents into a source-weighted, tokenized corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage consumes the full output of the previous one. All but the last preserve the document
schema and pass through any extra columns, regardless of name. Texts are never truncated, null ids
and sources are treated as ordinary values, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from starlot.frames import ensure_min_parallelism
from starlot.llm import line_rules, mixing, queries, sanitisation, simhash
from starlot.scratch import staged
from starlot.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out non-prose lines and documents that are short, repetitive or lose too much text.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    return line_rules.clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each connected cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and nulls are preserved."""
    return sanitisation.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids.

    Null and empty texts have zero weight. Duplicate rows are sampled together.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.source_weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ids, with digests of the ids and of the decoded text.

    Null and empty texts have no tokens. Duplicate rows are each encoded.
    """
    return queries.tokens_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, ensure_min_parallelism(docs, "doc_id"), sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)

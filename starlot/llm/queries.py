"""Queries that run each corpus operator with its production settings on a full input table.

The data directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Vocabularies are read from the directory set in the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.llm import (
    bpe,
    corpus,
    html_extraction,
    line_quality,
    line_rules,
    mixing,
    multi_index,
    personal_data,
    sanitisation,
    sharding,
    simhash,
    token_files,
)
from starlot.scratch import create_scratch_folder


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        corpus.read(spark, data_dir, "documents")
    )
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line quality model trained with 20% of the documents held out."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = line_quality.train(
        docs, corpus.read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scores = line_quality.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back and summarise each document."""
    path = create_scratch_folder(spark, "tokens")
    docs = corpus.read(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, path, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return token_files.read_tokens(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether line cleaning keeps it."""
    return line_rules.assess(corpus.read(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(
        corpus.read(spark, data_dir, "documents"), shards=8
    )
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms from which PII could be inferred."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return sanitisation.find_spans(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*personal_data.PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of every 50th embedding, excluding self-matches."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    list_length = multi_index.estimate_list_length(index, k=5)
    return multi_index.search(
        index, embeddings.filter("vec_id % 50 = 0"), 5, list_length
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix with source weights 5, 2, 1, 5, ..."""
    mix = mixing.plan_mix(corpus.read(spark, data_dir, "documents"), source_weights)
    return mixing.get_sampled_word_counts(mix)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokens_with_digests(corpus.read(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    return html_extraction.extract_main_text(corpus.read(spark, data_dir, "pages"))


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign the weights 5, 2 and 1 cyclically to the sorted ``sources``."""
    return dict(zip(sources, cycle((5, 2, 1))))


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``token_ids`` with SHA-256 digests of the 32-bit ids and of the decoded text."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    id_bytes = [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    encoded = bpe.encode(docs, ranks)
    return bpe.with_pieces(
        encoded, id_bytes=id_bytes, pieces=bpe.ranks_to_pieces(ranks)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.concatenate("token_ids", F.col("id_bytes")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", F.col("pieces")), 256).alias("decoded_sha256"),
        "token_ids",
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

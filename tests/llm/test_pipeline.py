"""Test the five pipeline stages on a corpus with known cases. All personal data is synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlot.scratch import staged
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    frame,
    prose,
    make_edge_case_documents,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("query", [corpus_pipeline.run])
def test_pipeline_handles_edge_case_and_empty_corpora(query, data, result):
    assert bool(result.rows) == (data == "odd")
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result.rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    docs = with_conflicting_columns(frame(spark, make_edge_case_documents()))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes or name == "byte_pair_tokens"
    assert set(values(result, "doc_id")) <= set(values(docs, "doc_id"))


def test_each_stage_handles_invalid_utf8(spark):
    # Inject a synthetic byte that is invalid in UTF-8.
    invalid_text = F.concat(F.lit(b"\xff ").cast("string"), "text")
    docs = staged(frame(spark, documents([prose(1)])).withColumn("text", invalid_text))
    assert [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ] == [1] * 5


def test_each_stage_output_feeds_the_next_stage(spark, tmp_path):
    clean = [*map(prose, range(60)), prose(100, 4000)]
    low_quality = [
        "Too short.",
        " | ".join(prose(101).split()),
        prose(102).replace(" ", "!! "),
    ]
    duplicates = [
        clean[0],
        clean[1].upper(),
        f"{clean[-1]} Amended.",
        f"{clean[2]}\nRead more",
    ]
    pii_text = f"{prose(103)} Write to ann@mail.example.org today."
    rows = documents(
        [*clean, pii_text, *low_quality, *duplicates], sources=("a", "b", "c")
    )

    docs, outputs = frame(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_SCHEMA.names
        docs = staged(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, deduplicated, sanitised, mixed = (
        [row.text for row in output] for output in outputs[:4]
    )

    assert sorted(filtered) == sorted([*clean, pii_text, *duplicates[:3], clean[2]])
    assert sorted(deduplicated) == sorted([*clean, pii_text])
    assert sorted(sanitised) == sorted(
        [*clean, f"{prose(103)} Write to [EMAIL] today."]
    )
    assert set(mixed) < set(sanitised) and max(Counter(mixed).values()) in (2, 3)
    expected = [
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in outputs[3]
    ]
    end_to_end_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows))
    for encoded_df in (docs, end_to_end_df):
        assert_same_rows(
            encoded_df.select("doc_id", "decoded_sha256").collect(), expected
        )

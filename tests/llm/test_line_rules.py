from collections import Counter

import pytest

from starlot.llm import line_rules, queries
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan


def measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.line_rule_verdicts])
def test_metrics_match_brute_force(query, data, result):
    expected = map(measures, read_table_rows(result.folder, "documents"))
    assert_same_rows([row[:7] for row in result.rows], expected)
    assert not any(row.kept for row in result.rows if row.base_failed)


@pytest.mark.parametrize("data", ["sf0.01"])
@pytest.mark.parametrize("query", [queries.line_rule_verdicts])
def test_drops_low_quality_documents_and_keeps_clean_ones(query, data, result):
    results_by_id = {row.doc_id: row for row in result.rows if not row.base_failed}
    labels = [
        row
        for row in read_table_rows(result.folder, "labels")
        if row["doc_id"] in results_by_id
    ]
    assert [x for x in labels if results_by_id[x["doc_id"]].kept != x["quality"]] == []


def test_each_rule_removes_only_matching_lines(spark):
    policy_mention = f"{prose(2, 40)} We changed the privacy policy."
    valid_lines = [
        prose(1, 200),
        "",
        "He asked, “Why?”",
        "It has three parts:",
        "終わり。",
        policy_mention,
    ]
    invalid_lines = [
        "no full stop here",
        "BUY!! NOW!! PLEASE.",
        "Home | News | Shop",
        "» Read more",
    ]
    text = "\n".join(
        [*invalid_lines, *valid_lines, "© 2020 Someone. All Rights Reserved."]
    )
    (row,) = line_rules.assess(frame(spark, documents([text]))).collect()
    assert (row.n_punctuation, row.n_navigation, row.n_boilerplate) == (2, 2, 1)
    assert row.kept and row.clean_text == "\n".join(valid_lines)


def test_removed_fraction_threshold_is_inclusive(spark):
    sentence = "a b c d e f g h i j k."
    docs = frame(
        spark,
        documents([f"{sentence}\n{'x' * removed_chars}" for removed_chars in (8, 9)]),
    )
    assert [row.kept for row in line_rules.assess(docs).collect()] == [True, False]
    assert [(x.text, x.n_chars) for x in line_rules.clean(docs).collect()] == [
        (sentence, 22)
    ]


def test_edge_case_rows_are_assessed_independently_and_keep_their_columns(spark):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(frame(spark, rows))
    assert_same_rows(
        [row[:7] for row in line_rules.assess(docs).collect()], map(measures, rows)
    )
    cleaned = line_rules.clean(docs)
    assert cleaned.dtypes == docs.dtypes
    row_counts = Counter((row.text, row.kept, row.row) for row in cleaned.collect())
    assert (
        row_counts[prose(5), "mine", "mine"] == 3
        and row_counts[prose(7), "mine", "mine"] == 1
    )


def test_plan_has_no_python_udfs_or_shuffle(spark):
    plan = get_query_plan(
        line_rules.clean(spark.range(9).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )

"""All names, addresses and numbers in this file are synthetic test data."""

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starlot.llm import personal_data, queries, sanitisation
from starlot.llm.sanitisation import SanitisationPolicy
from tests.llm.support import (
    documents,
    frame,
    prose,
    read_table_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CLEAN_TEXTS = [
    f"Write to the lighthouse or ask at home. {prose(seed, 10)}" for seed in range(40)
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, value):
        digits = [int(x) for x in value if x.isdigit()][::-1]
        luhn = sum(
            x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    if len(set(text)) == 1 and len(text) > 19:
        return []
    matches = [
        (kind, x)
        for kind, pattern in PATTERNS.items()
        for x in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def run_sanitisation(spark, texts, policy=SanitisationPolicy()) -> list[str]:
    docs = frame(spark, documents([*texts, *CLEAN_TEXTS]))
    rows = sorted(sanitisation.sanitise(docs, policy).collect())
    assert [row.text for row in rows[len(texts) :]] == CLEAN_TEXTS
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows[: len(texts)]]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.personal_data_spans])
def test_spans_start_with_reference_regex_spans(query, data, result):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(result.folder, "documents")
    }
    assert sorted(row.doc_id for row in result.rows) == sorted(texts)
    for row in result.rows:
        spans = reference_spans(texts[row.doc_id])
        serialised = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(spans)


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@.-+_ (é1",
        "a",
        "b" * 21,
        "0255.",
        "256",
        "1.2",
        "@x.y",
        "4111 1111",
        "1" * 8,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert list(personal_data.find(text)) == reference_spans(text)
    assert list(personal_data.find("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1")) == []


def test_terms_that_reveal_an_entity_are_generalised_or_removed(each_spark):
    texts = [
        "Write to Lindqvist at ann@x.org, Zyx",
        "Ask Zyx Lindqvist Quorn: ANN@x.org",
    ]
    assert run_sanitisation(each_spark, [*texts, "Quorn or ann@x.org"]) == [
        "Write to li* at [EMAIL], [REMOVED]",
        "Ask [REMOVED] li* [REMOVED]: [EMAIL]",
        "[REMOVED] or [EMAIL]",
    ]


def test_detects_revealing_term_hundreds_of_words_from_entity(spark):
    filler = "ask at home " * 200
    texts = [f"Lindqvist {filler}ann@x.org", f"ann@x.org {filler}Lindqvist"]
    assert run_sanitisation(spark, texts) == [
        f"li* {filler}[EMAIL]",
        f"[EMAIL] {filler}li*",
    ]


def test_cooccurrence_counts_every_document_with_term_and_entity(spark):
    emails = "zyx@x.org bo@x.org"
    filler = "ask at home " * 200
    texts = [
        f"Zyx {emails}",
        f"{emails} Zyx",
        *[f"Zyx {filler}{emails}"] * 7,
        emails,
        "Zyx",
    ]
    terms = sanitisation.find_revealing_terms(
        frame(spark, documents([*texts, *CLEAN_TEXTS]))
    )
    disclosure = 1 + math.log(10 / 11) / math.log(51 / 10)
    assert_same_rows(terms.collect(), [("zyx", disclosure, "[REMOVED]")])


def test_duplicates_add_no_cooccurrences_and_overlapping_entities_are_fully_redacted(
    spark,
):
    texts = ["Zyx +1 10.20.30.40 55 Quorn"] * 3
    assert run_sanitisation(spark, texts) == ["Zyx [PHONE] Quorn"] * 3


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = [
        *[f"Grey fever needs zeltamir {x}" for x in "uvwxy"],
        "Grey fever",
        "Took zeltamir.",
    ]
    taxonomy = F.create_map(F.lit("zeltamir"), F.lit("home"))
    policy = SanitisationPolicy(
        ["grey fever"], broader=lambda term: taxonomy[term], everywhere=True
    )
    terms = sanitisation.find_revealing_terms(
        frame(spark, documents([*texts, *CLEAN_TEXTS])), policy
    )
    disclosure = math.log((5 / 47) / (6 / 47 * 6 / 47)) / -math.log(6 / 47)
    expected = [("needs", 1.0, "[REMOVED]"), ("zeltamir", disclosure, "home")]
    assert_same_rows(terms.collect(), expected)
    assert run_sanitisation(spark, texts, policy)[-3:] == [
        "[PROTECTED] [REMOVED] home y",
        "[PROTECTED]",
        "Took home.",
    ]


def test_edge_case_rows_without_personal_data_are_unchanged(spark):
    docs = with_conflicting_columns(frame(spark, make_edge_case_documents()))
    sanitised_df = sanitisation.sanitise(docs)
    assert sanitised_df.dtypes == docs.dtypes
    assert_same_rows(sanitised_df.collect(), docs.collect())

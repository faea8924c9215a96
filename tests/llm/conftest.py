"""Corpus table fixtures for query tests."""

import math
import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, write_tables
from tests.support import data_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    # The addresses and numbers are synthetic test data.
    pii_text = f"😀 {prose(8)} ann@mail.example.org, 10.0.0.256, 10.0.0.1 and 4111 1111 1111 1111."
    docs = documents([*EDGE_CASE_TEXTS, pii_text])
    rng = random.Random(0)
    vectors = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(40)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1, None, 1, 1, 1],
        [math.nan] * 5,
        [1, 1, 1, 1, -math.inf],
    ]
    vectors = [*vectors, *invalid_vectors, *vectors[:1] * 8]
    htmls = [
        None,
        "",
        "<article><</article>",
        "<!-- open",
        "<script>open",
        "<div>" * 5000,
    ]
    return {
        "documents": docs,
        "labels": [{**row, "quality": (1, 0, None)[row["doc_id"] % 3]} for row in docs],
        "embeddings": [
            {"vec_id": 25 * i - 50, "embedding": x} for i, x in enumerate(vectors)
        ],
        "pages": [
            {
                "page_id": i,
                "url": (None, "no url", "http://a.example/")[i % 3],
                "html": html,
            }
            for i, html in enumerate(htmls * 2)
        ],
    }


@pytest.fixture(scope="session")
def inputs(spark, shuffling_spark, tmp_path_factory):
    """Map each test dataset name to its Spark session and data directory."""
    return {
        **{name: (spark, data_dir(name)) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": (
            shuffling_spark,
            write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

"""Tests that approximate queries and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from starlot.estimates import queries
from starlot.estimates.sketches import QUANTILES
from starlot.quality.queries import audit_sample
from starlot.schema import DIMENSIONS, FACT_KEYS

pytestmark = pytest.mark.parametrize("data", ["sf0.1", "odd", "empty"])


@pytest.mark.parametrize("query", [queries.approx_distinct_members])
def test_approx_distinct_counts_are_within_five_percent(result):
    exact_counts = result.sql("""
        SELECT period, count(*), count(DISTINCT branch_id), count(DISTINCT dealer_id),
               count(DISTINCT [branch_id, dealer_id, model_id, date_id])
        FROM bronze_sales,
             unnest([strftime(landed_at, '%Y-%m'), strftime(landed_at, '%Y'), 'all']) AS t(period)
        GROUP BY period
        """)
    for actual, expected in zip(sorted(result.rows), sorted(exact_counts), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("query", [queries.approx_price_quantiles])
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(result):
    groups = result.sql("""
        SELECT category, sale_year, list(price ORDER BY price)
        FROM current_sales WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL
        """)
    prices_by_group = {(category, year): prices for category, year, prices in groups}
    assert len(result.rows) == len(prices_by_group)
    for row in result.rows:
        prices = prices_by_group[row.model_category, row.sale_year]
        assert row.sale_count == len(prices)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(prices) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )


@pytest.mark.parametrize("query", [queries.approx_merge_screen])
def test_merge_prefilter_has_no_false_negatives_and_few_false_positives(result):
    join_clauses = " ".join(
        f"JOIN (SELECT {dim.id}, min({dim.key}) AS {dim.key} FROM stored_{dim.name} "
        f"GROUP BY ALL) USING ({dim.id})"
        for dim in DIMENSIONS
    )
    key_columns = ", ".join(FACT_KEYS)
    keyed_sales = result.sql(
        f"SELECT row_id, {key_columns} FROM current_sales {join_clauses}"
    )
    assert sorted(row[:5] for row in result.rows) == sorted(keyed_sales)

    existing_keys = set(result.sql(f"SELECT {key_columns} FROM stored_fact"))
    assert all(row.maybe_stored for row in result.rows if row[1:5] in existing_keys)
    new_key_flags = [
        row.maybe_stored for row in result.rows if row[1:5] not in existing_keys
    ]
    assert sum(new_key_flags) <= max(0.02 * len(new_key_flags), 10)


@pytest.mark.parametrize("query", [audit_sample])
def test_audit_sample_returns_one_percent_of_each_stratum_unchanged(result):
    sales = result.sql(f"""
        SELECT {", ".join(result.columns[:-1])}, count(*) OVER stratum,
               2 * row_number() OVER (stratum ORDER BY row_id) <= count(*) OVER stratum
        FROM current_sales WINDOW stratum AS (PARTITION BY source_system, sale_year)
        """)
    in_lower_half = {sale[:-1]: sale[-1] for sale in sales}
    assert len(set(result.rows)) == len(result.rows)
    flags_by_stratum = defaultdict(list)
    for row in result.rows:
        flags_by_stratum[row.source_system, row.sale_year].append(
            in_lower_half[tuple(row)]
        )

    strata = result.sql(
        "SELECT source_system, sale_year, count(*) FROM current_sales GROUP BY ALL"
    )
    for source, year, size in strata:
        assert len(flags_by_stratum[source, year]) == math.ceil(size / 100)
    if len(result.rows) > 1000:
        assert sum(map(sum, flags_by_stratum.values())) / len(
            result.rows
        ) == pytest.approx(0.5, abs=0.05)

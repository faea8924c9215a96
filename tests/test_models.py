"""Tests that each model matches a brute-force reference or beats a baseline on holdout data."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from starlot.models import queries
from tests.support import assert_same_rows, day, make_sale, write_lake

REALISTIC_DATASETS = ["sf0.01", "sf0.1"]
parametrize_all_datasets = pytest.mark.parametrize(
    "data", [*REALISTIC_DATASETS, "odd", "empty"]
)
PRICED_SALES_SQL = "current_sales WHERE revenue > 0 AND units_sold > 0"


def aggregate_by_key(pairs, agg_func) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: agg_func(group_values) for key, group_values in groups.items()}


@parametrize_all_datasets
@pytest.mark.parametrize("query", [queries.dealer_price_index])
def test_price_index_matches_row_level_alternating_means(result):
    sales = result.sql(
        f"SELECT dealer_id, model_id, ln(price) FROM {PRICED_SALES_SQL} "
        "AND dealer_id IS NOT NULL AND model_id IS NOT NULL"
    )
    dealer_effects = defaultdict(float)
    for _ in range(10):
        model_effects = aggregate_by_key(
            ((model, y - dealer_effects[dealer]) for dealer, model, y in sales), fmean
        )
        dealer_effects = aggregate_by_key(
            ((dealer, y - model_effects[model]) for dealer, model, y in sales), fmean
        )
    counts = Counter(dealer for dealer, _, _ in sales)
    assert_same_rows(
        result.rows,
        [(x, counts[x], math.exp(dealer_effects[x])) for x in dealer_effects],
    )


@parametrize_all_datasets
@pytest.mark.parametrize("query", [queries.unit_price_model])
def test_price_model_beats_category_median_baseline(data, result):
    expected = result.sql(f"""
        SELECT row_id, 'holdout', price FROM {PRICED_SALES_SQL} AND row_id % 5 = 0
        UNION ALL
        SELECT row_id, 'missing', NULL FROM current_sales WHERE revenue IS NULL AND units_sold > 0
        """)
    assert_same_rows([row[:3] for row in result.rows], expected)
    assert all(0 < row.predicted_price < math.inf for row in result.rows)
    if data in REALISTIC_DATASETS:
        train_rows = result.sql(
            f"SELECT category, price FROM {PRICED_SALES_SQL} AND row_id % 5 <> 0"
        )
        global_median = median(price for _, price in train_rows)
        medians = {**aggregate_by_key(train_rows, median), None: global_median}
        holdout_rows = result.sql(
            f"SELECT category, price FROM {PRICED_SALES_SQL} AND row_id % 5 = 0"
        )
        baseline_error = median(
            abs(medians.get(category, global_median) / price - 1)
            for category, price in holdout_rows
        )
        predictions = [row for row in result.rows if row.row_kind == "holdout"]
        error = median(
            abs(row.predicted_price / row.actual_price - 1) for row in predictions
        )
        assert error <= 0.4 * baseline_error


@parametrize_all_datasets
@pytest.mark.parametrize("query", [queries.category_demand_forecast])
def test_forecast_beats_seasonal_naive_baseline(data, result):
    expected = result.sql("""
        SELECT category, month_no,
               sum(if(sale_year = 2023 AND sale_month = month_no, units_sold, 0)),
               sum(if(sale_year = 2024 AND sale_month = month_no, units_sold, 0))
        FROM current_sales, range(1, 13) AS months(month_no)
        WHERE model_id IS NOT NULL AND units_sold > 0 AND sale_month BETWEEN 1 AND 12
        GROUP BY category, month_no HAVING bool_or(sale_year BETWEEN 2021 AND 2023)
        """)
    assert_same_rows([row[:4] for row in result.rows], expected)
    assert all(0 <= row.forecast_units < math.inf for row in result.rows)
    if data in REALISTIC_DATASETS:
        error = sum(abs(row.forecast_units - row.actual_units) for row in result.rows)
        baseline_error = sum(
            abs(row.prior_units - row.actual_units) for row in result.rows
        )
        assert error <= 0.95 * baseline_error


@parametrize_all_datasets
@pytest.mark.parametrize("query", [queries.dealer_segments])
def test_segments_are_compact_and_dealers_are_assigned_to_nearest_centroid(
    data, result
):
    expected = result.sql(
        "SELECT dealer_id, count(*), avg(units_sold), sum(revenue) / sum(units_sold) "
        f"FROM {PRICED_SALES_SQL} AND dealer_id IS NOT NULL GROUP BY dealer_id"
    )
    assert_same_rows([row[:4] for row in result.rows], expected)
    segments = np.array([row.segment_no for row in result.rows])
    assert set(segments) <= {0, 1, 2, 3}
    if data in REALISTIC_DATASETS:
        assert len(set(segments)) == 4
        log_features = np.log([row[1:4] for row in result.rows])
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = np.array(
            [points[segments == segment_no].mean(axis=0) for segment_no in range(4)]
        )
        nearest_segments = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        unexplained_variance_ratio = ((points - centroids[segments]) ** 2).sum() / (
            points**2
        ).sum()
        assert (nearest_segments == segments).mean() >= 0.95
        assert unexplained_variance_ratio <= 0.6


@parametrize_all_datasets
@pytest.mark.parametrize("query", [queries.dealer_model_recommendations])
def test_recommendations_exclude_sold_models_and_beat_popularity_baseline(data, result):
    def get_dealer_model_pairs(time_filter: str) -> set[tuple]:
        valid_filter = (
            "dealer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0"
        )
        sql = f"SELECT dealer_id, model_id FROM bronze_sales WHERE {valid_filter} AND landed_at {time_filter}"
        return set(result.sql(sql))

    train_pairs = get_dealer_model_pairs("< '2024-07-01'")
    holdout_pairs = get_dealer_model_pairs(">= '2024-07-01'")
    dealer_counts = Counter(model for _, model in train_pairs)
    models_by_popularity = sorted(
        dealer_counts, key=lambda model: (-dealer_counts[model], model)
    )
    unsold_by_dealer = {
        dealer: [model for model in models_by_popularity if model not in sold_models]
        for dealer, sold_models in aggregate_by_key(train_pairs, set).items()
    }
    recommendations_by_dealer = aggregate_by_key(
        ((row.dealer_id, row[1:]) for row in result.rows), sorted
    )
    assert recommendations_by_dealer.keys() <= unsold_by_dealer.keys()
    for dealer, candidates in unsold_by_dealer.items():
        recommendations = recommendations_by_dealer.get(dealer, [])
        assert [rank for rank, _ in recommendations] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len({model for _, model in recommendations} & set(candidates)) == len(
            recommendations
        )
    if data in REALISTIC_DATASETS:
        hits = sum(
            (row.dealer_id, row.model_id) in holdout_pairs for row in result.rows
        )
        baseline_hits = sum(
            (x, model) in holdout_pairs
            for x in unsold_by_dealer
            for model in unsold_by_dealer[x][:5]
        )
        assert hits >= 1.2 * baseline_hits


def make_sales_history() -> list[dict]:
    return [
        make_sale(
            row_id,
            dealer_id=f"DLR{row_id % 7}",
            model_id=f"{'Van' if row_id % 3 else 'Bus'}-M{row_id % 23}",
            date_id=f"DT{row_id}",
            revenue=1000 + 37 * (row_id % 11),
            sale_year=2021 + row_id % 4,
            sale_month=1 + row_id // 4 % 12,
            landed_at=day(2 * row_id),
        )
        for row_id in range(1, 121)
    ]


@pytest.mark.parametrize(
    "model, is_held_out, change, predictions",
    [
        (
            queries.unit_price_model,
            lambda row: row["row_id"] % 5 == 0,
            {"revenue": 10**9},
            ["row_id", "predicted_price"],
        ),
        (
            queries.category_demand_forecast,
            lambda row: row["sale_year"] == 2024,
            {"units_sold": 900},
            ["model_category", "sale_month", "forecast_units"],
        ),
        (
            queries.dealer_model_recommendations,
            lambda row: row["landed_at"] >= day(182),
            {"model_id": "Van-M1"},
            ["dealer_id", "suggestion_no", "model_id"],
        ),
    ],
    ids=["price", "demand", "suggestions"],
)
def test_holdout_rows_do_not_leak_into_training(
    spark, tmp_path, model, is_held_out, change, predictions
):
    perturbed_rows = [
        {**row, **change} if is_held_out(row) else row for row in make_sales_history()
    ]
    before, after = (
        model(spark, write_lake(tmp_path / name, bronze_sales=rows))
        .select(predictions)
        .collect()
        for name, rows in [("before", make_sales_history()), ("after", perturbed_rows)]
    )
    assert before
    assert_same_rows(after, before)

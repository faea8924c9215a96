"""Recommend models that a dealer has not sold yet but is likely to sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null
from starlot.functions.sales import model_category
from starlot.operators.joins import lookup_join
from starlot.operators.windows import group_sum, row_number, sliced_window
from starlot.scratch import staged

# Weight of the market-wide popularity prior, as an equivalent number of the dealer's own sales.
MARKET_WEIGHT = 3


def recommend_models(bronze: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each dealer's ``top_k`` models among those sold only by other dealers.

    Dealers that sell the same make are considered similar. A model's score is its share of all
    sales in its category times the dealer's own sales in that category, plus a small term for its
    overall market share.

    To avoid a cross join of dealers and models, models are ranked by descending sales within each
    ``shelf`` (a category or the whole market). If a dealer has sold n models in a ranking, its best
    unsold models are within the top n + ``top_k``, so only those are scored.
    """
    sale_counts = staged(
        bronze.filter(
            all_not_null(["dealer_id", "model_id"]) & (F.col("units_sold") > 0)
        )
        .groupBy("dealer_id", "model_id")
        .agg(F.count("*").alias("sales"))
    )
    # A null ``shelf`` represents the whole market.
    category_sales = sale_counts.withColumn(
        "shelf", F.explode(F.array(model_category(), F.lit(None)))
    )

    dealer_totals = category_sales.groupBy("dealer_id", "shelf").agg(
        F.sum("sales").alias("own_sales"), F.count("*").alias("models_sold")
    )
    ranks = F.sequence(F.lit(1), F.col("models_sold") + top_k)
    candidate_ranks = staged(dealer_totals).withColumn("place", F.explode(ranks))
    joined = lookup_join(
        candidate_ranks,
        _rank_bestsellers(category_sales),
        ["shelf", "place"],
        "inner",
        null_safe=True,
    )
    candidates = (
        joined.groupBy("dealer_id", "model_id")
        .agg(F.max(_score()).alias("score"))
        .join(sale_counts, ["dealer_id", "model_id"], "left_anti")
    )
    score_window = Window.partitionBy("dealer_id").orderBy(F.desc("score"), "model_id")
    return (
        candidates.withColumn("suggestion_no", F.row_number().over(score_window))
        .filter(F.col("suggestion_no") <= top_k)
        .select("dealer_id", "suggestion_no", "model_id")
    )


def _rank_bestsellers(category_sales: DataFrame) -> DataFrame:
    """Rank models by sales per ``shelf`` as ``place``, adding model, group and market totals."""
    models = staged(
        category_sales.groupBy("shelf", "model_id").agg(
            F.sum("sales").alias("model_sales")
        )
    )
    market_sales = (
        models.filter(F.col("shelf").isNull()).agg(F.sum("model_sales")).scalar()
    )
    ranked = sliced_window(
        models.withColumn("descending", -F.col("model_sales")),
        ["shelf"],
        ["descending", "model_id"],
        place=row_number(),
        shelf_sales=group_sum("model_sales"),
    )
    return staged(ranked.withColumn("market_sales", market_sales))


def _score() -> Column:
    market_score = MARKET_WEIGHT * F.col("model_sales") / F.col("market_sales")
    category_score = F.col("own_sales") * (F.col("model_sales") / F.col("shelf_sales"))
    return market_score + F.when(F.col("shelf").isNotNull(), category_score).otherwise(
        0
    )

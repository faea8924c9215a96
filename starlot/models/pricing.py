"""Multiplicative pricing with effects for model, dealer, quarter and deal size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.frames import cached, repartition_by_size
from starlot.functions.columns import all_not_null
from starlot.functions.sales import has_valid_month, is_priced
from starlot.operators.joins import fits_broadcast, lookup_join
from starlot.scratch import staged

PRICE_INDEX_SWEEPS = 10
# Features that affect price besides the model, from coarsest to finest.
ADJUSTMENT_COLUMNS = ["quarter", "deal_size", "dealer_id"]
# Log-price residuals are clipped to this magnitude.
OUTLIER_LIMIT = 0.3
MEDIAN_ACCURACY = 1000


def dealer_price_index(
    sales: DataFrame, iterations: int = PRICE_INDEX_SWEEPS
) -> DataFrame:
    """Compute each dealer's price index, controlling for model mix; 1 is the market rate.

    Log price is fitted as a model effect plus a dealer effect by alternating means. Sales are
    pre-aggregated once to a count and a sum per dealer and model, which is all the iterations need.
    """
    priced = sales.filter(is_priced() & all_not_null(["dealer_id", "model_id"]))
    stats = staged(
        priced.groupBy("dealer_id", "model_id").agg(
            F.count("*").alias("sales"), F.sum(F.log("rev_per_unit")).alias("log_sum")
        )
    )

    def fit(group_key: str, stats_with_other_effect: DataFrame) -> DataFrame:
        residual_sum = F.sum(F.col("log_sum") - F.col("sales") * F.col("effect"))
        return stats_with_other_effect.groupBy(group_key).agg(
            (residual_sum / F.sum("sales")).alias("effect"),
            F.sum("sales").alias("sale_count"),
        )

    models = staged(fit("model_id", stats.withColumn("effect", F.lit(0.0))))
    # With few models, no dealer has many rows. The stats can then stay partitioned by dealer, and
    # each iteration shuffles only one partial sum per model and partition.
    can_broadcast = fits_broadcast(models)
    with cached(
        repartition_by_size(stats, "dealer_id") if can_broadcast else stats
    ) as stats:
        for _ in range(iterations - 1):
            dealers = fit(
                "dealer_id", lookup_join(stats, models, ["model_id"], "inner")
            )
            if can_broadcast:
                with_dealer_effect = stats.join(
                    dealers.hint("shuffle_hash"), "dealer_id"
                )
            else:
                with_dealer_effect = lookup_join(stats, dealers, ["dealer_id"], "inner")
            models = staged(fit("model_id", with_dealer_effect))
        dealers = staged(
            fit("dealer_id", lookup_join(stats, models, ["model_id"], "inner"))
        )
    return dealers.select(
        "dealer_id", "sale_count", F.exp("effect").alias("price_index")
    )


@dataclass(frozen=True)
class UnitPriceModel:
    """Global, per-category and per-model log prices, plus additive effects per adjustment level."""

    typical: float
    categories: DataFrame
    models: DataFrame
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> UnitPriceModel:
        """Fit on cleaned sales, scanning them once for base prices and once per adjustment.

        A model's base price is its median. Each adjustment is then the mean of the remaining
        residuals, shrunk towards zero for rare levels. Medians and ``OUTLIER_LIMIT`` make the fit
        robust to data entry errors that inflate revenue by 100x.
        """
        priced = _with_adjustment_features(sales.filter(is_priced()))
        by_model = priced.groupBy("model_category", "model_id")
        medians = staged(
            by_model.agg(_approx_median(F.log("rev_per_unit")).alias("log_price"))
        )
        global_median = medians.agg(_approx_median("log_price")).first()[0] or 0.0
        categories = medians.groupBy("model_category").agg(
            _approx_median("log_price").alias("fallback")
        )
        models = medians.drop("model_category")

        baseline = lookup_join(priced, models, ["model_id"], "inner")
        residual = F.log("rev_per_unit") - F.col("log_price")
        clipped = F.greatest(
            F.lit(-OUTLIER_LIMIT), F.least(residual, F.lit(OUTLIER_LIMIT))
        )
        effect = (F.sum(clipped) / (F.count("*") + 1)).alias("effect")
        effects = {}
        for name in ADJUSTMENT_COLUMNS:
            effects[name] = staged(
                _apply_effects(baseline, effects, priced).groupBy(name).agg(effect)
            )
        return cls(global_median, categories, models, effects)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column.

        A null or unseen model falls back to its category median, then to the global median. A null
        or unseen adjustment level has no effect.
        """
        features = _with_adjustment_features(sales)
        joined = lookup_join(features, self.models, ["model_id"])
        joined = lookup_join(
            joined, self.categories, ["model_category"], skewed_like=features
        )
        base_price = F.coalesce("log_price", "fallback", F.lit(self.typical))
        predicted = _apply_effects(
            joined.withColumn("log_price", base_price), self.effects, features
        )
        return predicted.select(
            *sales.columns, F.exp("log_price").alias("predicted_price")
        )


def _with_adjustment_features(sales: DataFrame) -> DataFrame:
    quarter = F.when(
        has_valid_month(), F.col("sale_year") * 4 + F.ceil(F.col("sale_month") / 3)
    )
    # Log-scale buckets, two per doubling: 1, 2, 3, 4-5, 6-7, 8-11, ... units.
    deal_size = F.floor(2 * F.log2("units_sold"))
    return sales.withColumns({"quarter": quarter, "deal_size": deal_size})


def _apply_effects(
    rows: DataFrame, effects: dict[str, DataFrame], skewed_like: DataFrame
) -> DataFrame:
    for name, table in effects.items():
        rows = (
            lookup_join(rows, table, [name], skewed_like=skewed_like)
            .withColumn("log_price", F.col("log_price") + F.zeroifnull("effect"))
            .drop("effect")
        )
    return rows


def _approx_median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, MEDIAN_ACCURACY)

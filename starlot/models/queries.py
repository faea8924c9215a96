"""Queries that fit models to the feed in a data directory. Predictive models use a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.sales import is_priced
from starlot.models import demand, identity, pricing, recommendations, segments
from starlot.plans.silver import clean_sales
from starlot.schema import MEASURES
from starlot.scratch import staged
from starlot.sources import lake


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer ids that belong to one company across name changes and re-registrations."""
    return identity.resolve_identity_groups(lake.bronze(spark, data_dir))


def dealer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's price index, controlling for model mix."""
    return pricing.dealer_price_index(clean_sales(lake.bronze(spark, data_dir)))


def unit_price_model(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Predict prices for holdout sales and sales with missing revenue, training on the rest."""
    columns = [
        "row_id",
        "dealer_id",
        "model_id",
        "model_category",
        "sale_year",
        "sale_month",
    ]
    sales = staged(
        clean_sales(lake.bronze(spark, data_dir)).select(*columns, *MEASURES)
    )
    is_holdout = F.col("row_id") % hold_out_one_in == 0
    model = pricing.UnitPriceModel.fit(sales.filter(~is_holdout))

    missing_revenue = F.col("revenue").isNull() & (F.col("units_sold") > 0)
    row_kind = F.when(is_priced() & is_holdout, "holdout").when(
        missing_revenue, "missing"
    )
    to_score = sales.withColumn("row_kind", row_kind).filter(
        F.col("row_kind").isNotNull()
    )
    actual_price = F.col("rev_per_unit").alias("actual_price")
    return model.predict(to_score).select(
        "row_id", "row_kind", actual_price, "predicted_price"
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast monthly units per model category for ``year`` from the previous three years."""
    return demand.backtest(clean_sales(lake.bronze(spark, data_dir)), year)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into four segments by volume, deal size and price level."""
    return segments.segment_dealers(clean_sales(lake.bronze(spark, data_dir)))


def dealer_model_recommendations(
    spark: SparkSession, data_dir: str, landed_before: str = "2024-07-01"
) -> DataFrame:
    """Recommend five models per dealer, training on rows that landed before the cutoff date."""
    before_cutoff = F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz")
    return recommendations.recommend_models(
        lake.bronze(spark, data_dir).filter(before_cutoff)
    )

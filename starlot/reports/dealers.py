"""Dealer-level revenue reports. ``sales`` must be cleaned, with one row per sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlot.functions.columns import all_not_null, total
from starlot.functions.sales import has_valid_month
from starlot.operators.windows import group_sum, row_number, running_sum, sliced_window
from starlot.scratch import staged

# ABC thresholds: a class ends with the dealer whose cumulative revenue reaches this percentage.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_per_category(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top dealers by revenue per year and category, with market share. Includes ties."""
    market_keys = ["sale_year", "model_category"]
    totals = (
        sales.filter(all_not_null([*market_keys, "dealer_id"]))
        .groupBy(*market_keys, "dealer_id")
        .agg(total("revenue").alias("total_revenue"))
    )
    # A rank-only window lets Spark apply the top-N limit in each partition before the shuffle.
    rank = F.rank().over(
        Window.partitionBy(*market_keys).orderBy(F.desc("total_revenue"))
    )
    top_dealers = totals.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= top_n
    )
    market_totals = totals.groupBy(*market_keys).agg(
        F.sum(_widen_revenue("total_revenue")).alias("market_revenue")
    )
    share = F.try_divide("total_revenue", F.col("market_revenue").cast("double"))
    return top_dealers.join(market_totals, market_keys).select(
        *top_dealers.columns, share.alias("revenue_share")
    )


def running_revenue(sales: DataFrame) -> DataFrame:
    """Return each dealer's monthly revenue with year-to-date and trailing three-month totals."""
    valid_sales = sales.filter(F.col("dealer_id").isNotNull() & has_valid_month())
    monthly_totals = valid_sales.groupBy("dealer_id", "sale_year", "sale_month").agg(
        total("revenue").alias("month_revenue")
    )
    month_index = F.col("sale_year") * 12 + F.col("sale_month")
    trailing_window = (
        Window.partitionBy("dealer_id").orderBy(month_index).rangeBetween(-2, 0)
    )
    ytd_window = Window.partitionBy("dealer_id", "sale_year").orderBy("sale_month")
    # Apply the trailing window first so that the YTD window reuses its partitioning.
    return (
        monthly_totals.withColumn(
            "trailing_revenue", F.sum("month_revenue").over(trailing_window)
        )
        .withColumn("ytd_revenue", F.sum("month_revenue").over(ytd_window))
        .select(*monthly_totals.columns, "ytd_revenue", "trailing_revenue")
    )


def classify_dealers_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank dealers with positive revenue and assign ABC classes by cumulative revenue share."""
    totals = staged(
        sales.filter(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(total("revenue").alias("total_revenue"))
        .filter(F.col("total_revenue") > 0)
    )
    revenue = _widen_revenue("total_revenue")
    ranked = sliced_window(
        totals.withColumn("descending", -F.col("total_revenue")),
        [],
        ["descending", "dealer_id"],
        place=row_number(),
        so_far=running_sum(revenue),
        overall=group_sum(revenue),
    )
    running_total = F.col("so_far")
    grand_total = F.col("overall")
    revenue_class = (
        F.when(100 * (running_total - revenue) < CLASS_A_PERCENT * grand_total, "A")
        .when(100 * (running_total - revenue) < CLASS_B_PERCENT * grand_total, "B")
        .otherwise("C")
    )
    return ranked.select(
        *totals.columns,
        "place",
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        revenue_class.alias("revenue_class"),
    )


def _widen_revenue(column: str) -> Column:
    """Cast revenue to decimal, since the sum over all dealers can overflow a 64-bit integer."""
    return F.col(column).cast("decimal(19,0)")

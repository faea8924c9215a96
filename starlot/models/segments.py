"""Dealer segmentation by sales profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.functions.sales import is_priced
from starlot.scratch import staged

FEATURE_COLUMNS = ["sale_count", "mean_units", "average_price"]
MAX_ITERATIONS = 50
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def segment_dealers(
    sales: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster dealers by volume, deal size and price level; segment 0 has the fewest sales.

    The features are heavy-tailed and on different scales, so they are log-transformed and
    standardized before running k-means.
    """
    dealers = staged(
        sales.filter(is_priced() & F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.avg("units_sold").alias("mean_units"),
            (F.sum(F.col("revenue").cast("double")) / F.sum("units_sold")).alias(
                "average_price"
            ),
        )
    )
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    stats = dealers.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if stats[0][0] is None:
        return dealers.withColumn("segment_no", F.lit(0))
    standardized = [
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features = dealers.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(features)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    volume_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment_no = volume_ranks[F.col("prediction")].alias("segment_no")
    return model.transform(features).select(*dealers.columns, segment_no)

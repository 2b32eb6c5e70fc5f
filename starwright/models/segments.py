"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.periods import REPORTING_DAY
from starwright.reports.customers import compute_customer_activity
from starwright.session import materialize

_RFM_FEATURES = [
    f"ln(1 + greatest(double({name}), 0))"
    for name in ("recency_days", "carts", "spend")
]


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, today: date = REPORTING_DAY
) -> DataFrame:
    """Assign each customer to one of ``segments`` clusters of similar buying behaviour.

    Features are log-transformed and standardised, so that neither outlier accounts nor differences
    in feature scale dominate the clustering.
    """
    activity = materialize(compute_customer_activity(spark, data_dir, today))
    means, stddevs = activity.agg(
        F.array(*(F.expr(f"avg({feature})") for feature in _RFM_FEATURES)),
        F.array(*(F.expr(f"stddev_pop({feature})") for feature in _RFM_FEATURES)),
    ).first()
    if not any(stddevs):
        return activity.selectExpr("*", "0 AS segment")
    scaled = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_RFM_FEATURES, means, stddevs)
    )
    dataset = activity.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
    ).fit(dataset)
    return model.transform(dataset).drop("features")

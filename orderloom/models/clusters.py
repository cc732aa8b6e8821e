"""K-means clustering of buyers, for comparison with the rule-based segments."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt

from orderloom.columns import CUSTOMER_UNIQUE_ID, SEGMENT
from orderloom.functions.rfm import SEGMENTS
from orderloom.models.features import as_vector, log_amount, standardize_features
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.literals import array_literal
from orderloom.sources.staging import stage

log = logging.getLogger(__name__)

CLUSTER_FEATURES = ("recency_z", "frequency_z", "monetary_z")


def cluster_buyers(customers: DataFrame, k: int) -> DataFrame:
    """Assign each buyer a k-means ``cluster`` and compute the ``distance`` to its centroid.

    Recency, log frequency and log spend are standardized. Training runs on the distinct points,
    weighted by buyer count.
    """
    features = [col("recency_days"), F.log("frequency"), log_amount("monetary")]
    scaled_features = standardize_features(
        customers, dict(zip(CLUSTER_FEATURES, features, strict=True))
    )
    points = customers.withColumns(
        {name: scaled_features.get(name, lit(0.0)) for name in CLUSTER_FEATURES}
    )
    weighted_points = stage(
        points.groupBy(*CLUSTER_FEATURES).agg(count("*").alias("buyers"))
    )
    if weighted_points.isEmpty():
        assignments = points.withColumn("cluster", lit(0))
    else:
        k_means = KMeans(
            k=k,
            weightCol="buyers",
            predictionCol="cluster",
            solver="row",
            tol=0.01,
            seed=1,
        )
        model = k_means.fit(
            weighted_points.withColumn("features", as_vector(CLUSTER_FEATURES))
        )
        assignments = model.transform(
            points.withColumn("features", as_vector(CLUSTER_FEATURES))
        )

    centroids = [None] * k
    clusters = assignments.groupBy("cluster").agg(count("*"), _centroid())
    for cluster, size, centroid in clusters.collect():
        log.info(
            "Cluster %d has %d buyers around %s",
            cluster,
            size,
            dict(zip(CLUSTER_FEATURES, centroid)),
        )
        centroids[cluster] = centroid
    centroid_col = array_literal(centroids, "array<array<double>>")[col("cluster")]
    squared_diffs = [
        (col(name) - centroid_col[i]) ** 2 for i, name in enumerate(CLUSTER_FEATURES)
    ]
    return assignments.select(
        CUSTOMER_UNIQUE_ID,
        SEGMENT,
        "cluster",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def _centroid() -> Column:
    return array(*(avg(name) for name in CLUSTER_FEATURES)).alias("point")


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = len(SEGMENTS),
) -> DataFrame:
    """Return each buyer's k-means cluster and rule-based segment."""
    return cluster_buyers(Mart.open(spark, data_dir, settings).segments, k)

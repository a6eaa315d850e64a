"""Cluster drivers into driving styles by their distribution of violation types."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import is_violation
from fleetlake.functions.vectors import sparse_vector_sql
from fleetlake.operators.ordered import add_row_number
from fleetlake.operators.selection import distinct_non_null
from fleetlake.sources.lake import Lake
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 3


def count_violations_by_type(events: DataFrame) -> DataFrame:
    """Return the `count` of distinct violations per driver and event type."""
    violations = distinct_non_null(events.where(is_violation()), "driver_id")
    return violations.groupBy("driver_id", "event_type").count()


def _build_share_features(counts: DataFrame, min_violations: int) -> DataFrame:
    """Return each driver's `violation_count` and a `features` vector of violation type shares."""
    types = counts.select(F.lit(True).alias("all"), "event_type").distinct()
    types = materialize(
        add_row_number(types, ["all"], ["event_type"], "place"), "types"
    )
    features = sparse_vector_sql(
        types.count(),
        "transform(tallies, tally -> tally.place - 1)",
        "transform(tallies, tally -> tally.count / violation_count)",
    )
    return (
        counts.join(types, "event_type")
        .groupBy("driver_id")
        .agg(
            F.sum("count").alias("violation_count"),
            F.sort_array(F.collect_list(F.struct("place", "count"))).alias("tallies"),
        )
        .where(F.col("violation_count") >= min_violations)
        .selectExpr("driver_id", "violation_count", f"{features} AS features")
    )


def cluster_drivers(
    counts: DataFrame, k: int = 4, min_violations: int = 10
) -> DataFrame:
    """Assign a `cluster` to drivers with at least `min_violations`, by k-means on type shares."""
    features_df = materialize(_build_share_features(counts, min_violations), "mixes")
    if features_df.isEmpty():
        return features_df.select(
            "driver_id", "violation_count", F.lit(0).alias("cluster")
        )
    kmeans = KMeans(k=k, predictionCol="cluster")
    models = (
        kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(_KMEANS_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "driver_id", "violation_count", "cluster"
    )


def compute_cluster_mean_shares(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the mean share of each violation type per cluster, to guide driver coaching."""
    cluster_sizes = assignments.groupBy("cluster").agg(
        F.count("*").alias("driver_count")
    )
    return (
        counts.join(assignments, "driver_id")
        .groupBy("cluster", "event_type")
        .agg(F.sum(F.col("count") / F.col("violation_count")).alias("shares"))
        .join(cluster_sizes, "cluster")
        .withColumn("mean_share", F.col("shares") / F.col("driver_count"))
        .drop("shares")
    )


def publish_styles(lake: Lake, events: DataFrame) -> DataFrame:
    """Write the `driver_styles` and `style_mixes` tables and return `driver_styles`."""
    counts = materialize(count_violations_by_type(events), "tallies")
    assignments = lake.write_table(cluster_drivers(counts), "driver_styles")
    lake.write_table(compute_cluster_mean_shares(counts, assignments), "style_mixes")
    return assignments


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into four clusters by violation type distribution, for targeted coaching."""
    return publish_styles(
        Lake.temporary(spark), load_table(spark, data_dir, "truck_events")
    )

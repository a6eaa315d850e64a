"""Approximate analytics using bounded-size sketches and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import MILLISECOND, elapsed, utc_date
from fleetlake.functions.columns import all_not_null, sum_columns
from fleetlake.functions.events import event_date, is_violation
from fleetlake.operators.selection import select_non_null, top_n_per_key
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.tables import load_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# At this capacity, a frequent-items sketch has a count error below 0.05% of its input rows.
_MAX_TRACKED_DRIVERS = 6000
_MERGE_GROUPS = 256


def sketch_daily_drivers(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of drivers per route and UTC date. Sketches merge losslessly."""
    return (
        events.where(all_not_null("driver_id", "event_ts"))
        .groupBy("route_name", event_date())
        .agg(F.hll_sketch_agg("driver_id", _HLL_LG_CONFIG_K).alias("drivers"))
    )


def estimate_active_drivers(sketches: DataFrame, period: str = "week") -> DataFrame:
    """Estimate distinct drivers per route and period by merging daily sketches.

    `period` is `week`, `month`, `quarter` or `year`.
    """
    period_start = F.trunc("event_date", period).alias(f"{period}_start")
    return sketches.groupBy("route_name", period_start).agg(
        F.count("*").cast("int").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("approx_drivers"),
    )


def estimate_latency_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate event-to-arrival latency percentiles in milliseconds per UTC arrival date."""
    latency_ms = elapsed("event_ts", "received_at", MILLISECOND)
    percentiles = F.percentile_approx(
        latency_ms, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        parse_messages(messages)
        .where(F.isnotnull("event_ts"))
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_frequent_offenders(
    events: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the drivers whose estimated share of a violation type is at least `min_share`.

    Each task shuffles one frequent-items sketch per type instead of one row per driver. Sketches
    are merged in two stages so that no single task has to merge them all.
    """
    if min_share < 0.001:
        raise ValueError("shares below 0.001 are within the counting error")
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(driver_id, {_MAX_TRACKED_DRIVERS})"
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_DRIVERS})")
    return (
        select_non_null(events.where(is_violation()), "event_type", "driver_id")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("event_type", "merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("type_total"))
        .groupBy("event_type")
        .agg(merged_sketch.alias("sketch"), *sum_columns("type_total"))
        .select(
            "event_type",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_DRIVERS})")),
            "type_total",
        )
        .toDF("event_type", "driver_id", "approx_count", "type_total")
        .where(F.col("approx_count") >= min_share * F.col("type_total"))
    )


def sample_violations(
    events: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` violations per UTC date and event type.

    Rows with the lowest seeded hashes of their values are selected, so the sample is deterministic
    regardless of row order or partitioning.
    """
    stratum_keys = ["event_date", "event_type"]
    event_keys = ["driver_id", "truck_id", "event_ts"]
    violations = select_non_null(
        events.where(is_violation()), "event_type", *event_keys
    ).distinct()
    with_date = violations.select(event_date(), "*")
    row_hash = F.xxhash64(F.lit(seed), "event_type", *event_keys)
    stratum_sizes = with_date.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        top_n_per_key(with_date, stratum_keys, [row_hash, *event_keys], sample_size)
        .drop("place")
        .join(stratum_sizes, stratum_keys)
    )


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per route and estimate weekly active drivers from the sketches alone."""
    sketches = sketch_daily_drivers(load_table(spark, data_dir, "truck_events"))
    return estimate_active_drivers(
        Lake.temporary(spark).write_table(sketches, "daily_driver_sketches")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery latency, to tune how long live reports wait for late data."""
    return estimate_latency_percentiles(load_table(spark, data_dir, "event_messages"))


def approx_frequent_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every driver with at least a 0.2% share of a violation type, and none below 0.1%."""
    return estimate_frequent_offenders(load_table(spark, data_dir, "truck_events"))


def violation_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform, reproducible sample of five violations per day and type for manual review."""
    return sample_violations(load_table(spark, data_dir, "truck_events"))

"""Spatiotemporal self-join that finds nearby position reports from different entities."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import shift, time_bucket, is_within
from fleetlake.functions.geo import (
    EARTH_RADIUS_METRES,
    to_cartesian,
    haversine_distance,
)
from fleetlake.sources.scratch import materialize

_AXES = ("x", "y", "z")


def find_nearby_pairs(
    reports: DataFrame,
    entity_col: str,
    time_col: str,
    max_metres: float,
    max_gap: timedelta,
) -> DataFrame:
    """Find pairs of reports from different entities at most `max_metres` and `max_gap` apart.

    Reports are indexed on a grid of Earth-centred coordinates and time, which has no discontinuity
    at the antimeridian or the poles. Each report probes only the few cells within its search
    range, joining first to the other entities in those cells and then to their reports. Reports
    from the same entity are never compared, however many it sends from one location.

    Args:
        reports: Distinct rows with non-null `entity_col`, `time_col`, `latitude` and `longitude`.

    Returns:
        One row per pair, with the structs `earlier` and `later` and their distance in `metres`.
    """
    cell_size = 4 * max_metres
    bucket_width = 2 * max_gap
    report = F.struct(time_col, entity_col, "latitude", "longitude")
    earlier, later = F.col("earlier"), F.col("later")

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / cell_size)

    cell_indices = map(to_cell_index, to_cartesian(report, EARTH_RADIUS_METRES))
    indexed = materialize(
        reports.select(
            *map(Column.alias, cell_indices, _AXES),
            time_bucket(time_col, bucket_width).alias("slot"),
            F.col(entity_col).alias("owner"),
            report.alias("later"),
        ),
        "boxes",
    )

    probes = indexed.select(later.alias("earlier"))
    # Chord length never exceeds great-circle distance; the margin covers rounding error.
    radius = max_metres * 1.001
    for axis, coordinate in zip(_AXES, to_cartesian(earlier, EARTH_RADIUS_METRES)):
        cells = F.sequence(
            to_cell_index(coordinate - radius), to_cell_index(coordinate + radius)
        )
        probes = probes.withColumn(axis, F.explode(cells))
    buckets = F.sequence(
        time_bucket(earlier[time_col], bucket_width),
        time_bucket(shift(earlier[time_col], max_gap), bucket_width),
    )
    # Use a sort-merge join: Spark underestimates the exploded probes and might broadcast them.
    probes = probes.withColumn("slot", F.explode(buckets)).hint("merge")

    cell_keys = [*_AXES, "slot"]
    return (
        probes.join(indexed.select(*cell_keys, "owner").distinct(), cell_keys)
        .where(F.col("owner") != earlier[entity_col])
        .join(indexed, [*cell_keys, "owner"])
        .where(
            (earlier < later) & is_within(earlier[time_col], later[time_col], max_gap)
        )
        .select(
            earlier,
            later,
            haversine_distance(earlier, later, EARTH_RADIUS_METRES).alias("metres"),
        )
        .where(F.col("metres") <= max_metres)
    )

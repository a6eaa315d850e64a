"""Tests that compare the generic operators with brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import ordered
from fleetlake.operators.components import connected_components
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups
from fleetlake.operators.paths import shortest_paths
from fleetlake.operators.proximity import find_nearby_pairs
from fleetlake.operators.selection import top_n_per_key
from fleetlake.operators.sessions import with_session_start
from fleetlake.session import using_settings
from fleetlake.settings import MIN_SLICE_ROWS
from tests.rows import at, count_row_occurrences, frame


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("least_rows", [1, 40, 10_000])
def test_scans_match_window_functions_for_any_slice_size(spark, least_rows):
    rng = random.Random(least_rows)
    values = [None, *range(-5, 50)]
    positions = [None, *range(599)]
    rows = [
        (rng.choice(["a", "a", "b", None, f"k{n}"]), n, rng.choice(values))
        for n in positions
    ]
    df = frame(spark, "key string, place int, value int", rows)
    value_col = F.col("value")
    with using_settings(spark, {MIN_SLICE_ROWS.key: str(least_rows)}):
        groups = OrderedGroups(df, ["key"], ["place"])
    actual_df = groups.scan(
        df,
        before=ordered.Lag("value"),
        after=ordered.Lead("value"),
        total=ordered.RunningSum(F.zeroifnull(value_col)),
        peak=ordered.RunningMax(value_col),
        low=ordered.ReverseRunningMin(value_col),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.select(
        "place",
        F.lag(value_col).over(window),
        F.lead(value_col).over(window),
        F.sum(F.zeroifnull(value_col)).over(window),
        F.max(value_col).over(window),
        F.min(value_col).over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    assert groups.is_cut == (least_rows < len(rows))
    columns = ["place", "before.value", "after.value", "total", "peak", "low"]
    assert count_row_occurrences(actual_df, *columns) == count_row_occurrences(
        expected_df
    )


def test_skewed_key_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).select(
        F.expr("if(id % 3 = 0, -1, id div 100)").alias("key"), "id"
    )
    scanned_df = OrderedGroups(df, ["key"], ["id"]).scan(df, before=ordered.Lag("id"))
    slice_sizes = scanned_df.groupBy("key", "_slice").count()
    rows_per_task = 300_000 / max(3, spark.sparkContext.defaultParallelism)
    assert slice_sizes.agg(F.max("count")).first()[0] < rows_per_task / 2
    assert slice_sizes.where("key >= 0 AND _slice > 0").isEmpty()


def test_duplicate_rows_get_distinct_row_numbers(spark):
    df = frame(
        spark, "key int, value int", [(1, 5)] * 200 + [(1, 4), (None, 1), (None, 1)]
    )
    numbered_df = ordered.add_row_number(df, ["key"], ["value"], "number")
    duplicates = [(1, 5, row_number) for row_number in range(2, 202)]
    assert count_row_occurrences(numbered_df) == Counter(
        [(1, 4, 1), *duplicates, (None, 1, 1), (None, 1, 2)]
    )


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    rng = random.Random(0)
    values = [rng.choice([None, 0.0, 0.0, rng.randrange(90) / 7]) for _ in range(400)]
    df = frame(spark, "value double", [(value,) for value in values])
    non_null_values = [value for value in values if value is not None]
    ranks = {
        value: 1 + sum(other > value for other in non_null_values)
        for value in non_null_values
    }
    assert count_row_occurrences(
        ordered.rank_descending(df, "value", "rank")
    ) == Counter((value, ranks.get(value)) for value in values)


def test_as_of_join_returns_point_in_time_state(spark):
    expected = [(1, time, None, None) for time in range(10)]
    expected += [(1, time, 10, "old") for time in range(10, 60)]
    expected += [(1, time, 60, None) for time in range(60, 100)]
    expected += [(2, 50, None, None), (None, 50, None, None)]
    df = frame(spark, "key int, time int", [row[:2] for row in expected])
    states = [(1, 10, "old"), (1, 60, None), (2, 51, "later"), (None, 0, "nobody's")]
    states = frame(spark, "key int, since int, state string", states)
    assert count_row_occurrences(
        ordered.as_of_join(df, states, ["key"], "time", "since")
    ) == Counter(expected)


def test_gap_equal_to_threshold_continues_session(spark):
    expected_starts = {0: 0, 30: 0, 59: 0, 89.001: 89.001, 90: 89.001, 500: 500}
    df = frame(
        spark,
        "key int, time timestamp",
        [(1, at(minute)) for minute in expected_starts],
    )
    sessions = with_session_start(
        df, ["key"], "time", "time", timedelta(minutes=30), "start"
    )
    assert count_row_occurrences(sessions, "time", "start") == Counter(
        (at(minute), at(start)) for minute, start in expected_starts.items()
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with using_settings(spark, skew_join_conf):
        assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "key"))
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, lookup_df, ["key"]))


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(999).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
    )
    assert count_row_occurrences(top_df, "id", "place") == Counter(
        [(0, 1), (1, 1), (2, 2), (3, 2)]
    )
    assert "2, Partial" in get_final_plan(top_df)


def test_connected_components_are_merged_across_batches(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 1200)
    chain = nodes[:600]
    star = nodes[600:1000]
    cycle = nodes[1000:1190]
    isolated = nodes[1190:]
    edges = [*itertools.pairwise(chain), *itertools.pairwise([*cycle, cycle[0]])]
    edges += (
        [(max(star), node) for node in star] + edges[:50] + [(isolated[0], isolated[0])]
    )
    rng.shuffle(edges)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual_df = connected_components(
            frame(spark, "node bigint", list(zip(nodes))),
            frame(spark, "a bigint, b bigint", edges),
        )
    components = [chain, star, cycle, *zip(isolated)]
    assert count_row_occurrences(actual_df) == Counter(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_shortest_paths_across_blocks_match_bellman_ford(spark):
    rng = random.Random(2)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randrange(20)) for _ in range(150)
    ]
    edges.append((70, 0, 1))
    distances = {edges[0][0]: 0}
    for source, target, cost in edges * 60:
        if source in distances:
            distances[target] = min(
                distances.get(target, math.inf), distances[source] + cost
            )
    actual_df = shortest_paths(
        frame(spark, "source bigint, target bigint, cost bigint", edges),
        frame(spark, "node bigint", [edges[0][:1]]),
        block_of=lambda node: node % 3,
    )
    assert len(distances) > 40
    assert count_row_occurrences(actual_df) == Counter(distances.items())


def test_find_nearby_pairs_handles_pole_and_antimeridian(spark):
    rng = random.Random(3)
    positions = []
    for center_lat, center_lon, lon_spread in [
        (40, -96, 0.004),
        (0, 180, 0.003),
        (89.997, 0, 180),
    ] * 70:
        lon = (center_lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        lat = center_lat + rng.uniform(-0.003, 0.003)
        positions.append((at(rng.randrange(12)), rng.randrange(4), lat, lon))

    def to_unit_vector(position):
        lat, lon = map(math.radians, position[2:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    def distance_metres(a, b):
        return (
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
        )

    max_time_gap = timedelta(minutes=2)
    expected = [
        (a[2], b[2])
        for a, b in itertools.combinations(sorted(positions), 2)
        if a[1] != b[1] and b[0] - a[0] <= max_time_gap and distance_metres(a, b) <= 200
    ]
    df = frame(
        spark, "time timestamp, truck int, latitude double, longitude double", positions
    )
    actual_df = find_nearby_pairs(df, "truck", "time", 200, max_time_gap)
    assert len(expected) > 200
    assert count_row_occurrences(
        actual_df, "earlier.latitude", "later.latitude"
    ) == Counter(expected)

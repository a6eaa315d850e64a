"""Tests that compare sketch estimates and samples with exact results."""

import pytest

from fleetlake import queries
from fleetlake.plans import estimates
from fleetlake.sources.tables import load_table
from fleetlake.specs import load_spec_sql
from tests.compare import run_sql
from tests.rows import count_row_occurrences

DISTINCT_EVENTS_SUBQUERY = f"({load_spec_sql('distinct_events')})"
VALID_MESSAGES_SUBQUERY = f"({load_spec_sql('valid_messages')})"


@pytest.fixture(params=["large_fleet_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_weekly_active_drivers_are_within_tolerance(spark, data_dir):
    comparison = run_sql(
        f"""
        WITH exact AS (
            SELECT route_name AS route, date_trunc('week', event_date) AS monday,
                   count(DISTINCT event_date) AS days, count(DISTINCT driver_id) AS drivers
            FROM {DISTINCT_EVENTS_SUBQUERY} WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
        FROM exact FULL JOIN result ON route IS NOT DISTINCT FROM route_name AND monday = week_start
        """,
        data_dir,
        result=queries.approx_active_drivers(spark, data_dir),
    )
    for row in comparison.to_pylist():
        assert row["active_days"] == row["days"]
        assert row["approx_drivers"] == pytest.approx(row["drivers"], rel=0.03, abs=1)


def test_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    comparison = run_sql(
        f"""
        WITH exact AS (
            SELECT received_at::DATE AS received_date,
                   list(floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000)) AS delays
            FROM {VALID_MESSAGES_SUBQUERY} WHERE event_ts IS NOT NULL GROUP BY ALL)
        FROM exact FULL JOIN result USING (received_date)
        """,
        data_dir,
        result=queries.approx_delivery_delay(spark, data_dir),
    )
    for row in comparison.to_pylist():
        delays, count = sorted(row["delays"]), row["message_count"]
        assert count == len(delays)
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            ranks = [
                rank for rank, delay in enumerate(delays, 1) if delay == row[column]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def assert_frequent_offender_estimates(events_df):
    violations_df = events_df.where(
        "event_type <> 'Perfect Driving' AND driver_id IS NOT NULL"
    )
    exact_counts = count_row_occurrences(violations_df, "event_type", "driver_id")
    totals = count_row_occurrences(violations_df, "event_type")
    estimates_by_key = {
        row[:2]: row[2:]
        for row in count_row_occurrences(
            estimates.estimate_frequent_offenders(events_df)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    } <= estimates_by_key.keys()
    for key, (estimate, total) in estimates_by_key.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_finds_frequent_offenders(spark, data_dir):
    assert_frequent_offender_estimates(load_table(spark, data_dir, "truck_events"))


def test_finds_frequent_offenders_when_cardinality_exceeds_sketch_capacity(spark):
    driver_id_expr = (
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN -floor(sqrt(id % 62501)) ELSE id END"
    )
    events_df = spark.range(600_000).selectExpr(
        f"{driver_id_expr} AS driver_id", "'Overspeed' AS event_type"
    )
    assert_frequent_offender_estimates(events_df)


def test_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    sample_df = queries.violation_audit_sample(spark, data_dir)
    strata = run_sql(
        f"""
        WITH violations AS (
            FROM (SELECT DISTINCT event_date, event_type, driver_id, truck_id, event_ts
                  FROM {DISTINCT_EVENTS_SUBQUERY} WHERE unsafe)
            SELECT *, (row_number() OVER (stratum ORDER BY event_ts) - 0.5)
                          / count(*) OVER stratum AS place
            WHERE COLUMNS(*) IS NOT NULL
            WINDOW stratum AS (PARTITION BY event_date, event_type))
        SELECT count(*) AS size, max(stratum_size) AS stated, count(stratum_size) AS drawn,
               sum(place) FILTER (stratum_size > 5) AS places
        FROM violations NATURAL LEFT JOIN result
        GROUP BY event_date, event_type
        """,
        data_dir,
        result=sample_df,
    ).to_pandas()
    assert (
        strata["drawn"].sum()
        == len(count_row_occurrences(sample_df))
        == sample_df.count()
    )
    assert (strata["stated"] == strata["size"]).all()
    assert (strata["drawn"] == strata["size"].clip(upper=5)).all()
    if strata["places"].count() >= 100:
        assert strata["places"].mean() / 5 == pytest.approx(0.5, abs=0.04)


def test_sample_does_not_depend_on_row_order(spark, awkward_dir):
    events_df = load_table(spark, awkward_dir, "truck_events")
    shuffled_df = events_df.repartition(5).sortWithinPartitions("miles")
    assert count_row_occurrences(
        estimates.sample_violations(shuffled_df)
    ) == count_row_occurrences(estimates.sample_violations(events_df))

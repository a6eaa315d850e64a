from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import clock, geo
from fleetlake.functions.parsing import parse_value
from fleetlake.schemas import DOUBLE, INT, TIMESTAMP
from tests.rows import frame

EQUIVALENT_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.000Z",
    "2024-03-09T20:30:00.000-06:00",
]


def evaluate_expression(spark, expression, input_type, values):
    df = frame(spark, f"value {input_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+7", "7.0", " 7", "7\n", ""],
        ),
        (
            DOUBLE,
            {"-91.50": -91.5, "40": 40.0},
            ["1e3", ".5", "5.", "NaN", "1d", "39.5N"],
        ),
        (
            TIMESTAMP,
            dict.fromkeys(
                EQUIVALENT_TIMESTAMPS, datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
            ),
            [
                "2023-02-29 00:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01T08:00:00.000",
                "2024",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(spark, kind, readable, unreadable):
    parsed = evaluate_expression(
        spark, parse_value(F.col("value"), kind), "string", [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_date_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 5, 0, 4, 0, 9, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    dates = evaluate_expression(
        spark, clock.utc_date("value"), "timestamp", [*timestamps, None]
    )
    formatted = evaluate_expression(
        spark, clock.format_utc_unpadded("value"), "timestamp", [*timestamps, None]
    )
    assert dates == [date(2024, 3, 5), date(1969, 12, 31), None]
    assert formatted == ["2024-3-5 0:4:0", "1969-12-31 23:59:59", None]


def test_local_hour_follows_daylight_saving(spark):
    timestamps = [datetime(2024, 3, 10, hour, 30, tzinfo=UTC) for hour in (7, 8)]
    hour = clock.local_hour("value", "America/Chicago")
    assert evaluate_expression(spark, hour, "timestamp", timestamps) == [1, 3]


def test_format_decimal_avoids_scientific_notation(spark):
    expected = [
        "39.25",
        "-91.0",
        "0.0",
        "0.0005",
        "-0.0000123",
        "10000000.0",
        "123456789.25",
    ]
    assert (
        evaluate_expression(
            spark, geo.format_decimal(F.col("value")), "double", map(float, expected)
        )
        == expected
    )


def test_cell_ids_preserve_sort_order_and_round_trip_coordinates(spark):
    cells = [(y, x) for y in (-23040, -1, 0, 23040) for x in (-46080, -1, 0, 46080)]
    cell_id = geo.cell_id(F.col("y"), F.col("x"))
    sorted_df = frame(spark, "y int, x int", cells[::-1]).orderBy(cell_id)
    assert (
        list(map(tuple, sorted_df.select(*geo.cell_coordinates(cell_id)).collect()))
        == cells
    )

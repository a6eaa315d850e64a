"""Schemas of the fleet's input tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


EVENTS_SCHEMA = build_schema(
    driver_id=BIGINT,
    truck_id=BIGINT,
    event_type=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    route_name=STRING,
    event_ts=TIMESTAMP,
    miles=INT,
)
MESSAGES_SCHEMA = build_schema(
    message_id=BIGINT, received_at=TIMESTAMP, message_key=STRING, payload=STRING
)
FILE_LINES_SCHEMA = build_schema(line_id=BIGINT, file_name=STRING, line=STRING)
DRIVERS_SCHEMA = build_schema(
    driver_id=BIGINT,
    name=STRING,
    ssn=INT,
    location=STRING,
    certified=STRING,
    wage_plan=STRING,
    updated_at=TIMESTAMP,
)
TIMESHEET_SCHEMA = build_schema(
    driver_id=BIGINT, week=INT, hours_logged=INT, miles_logged=INT
)
TRUCKS_SCHEMA = build_schema(
    truck_id=BIGINT, odometer=INT, product=STRING, mpg=INT, model=STRING, model_year=INT
)

DRIVER_ATTRIBUTES = ("name", "ssn", "location", "certified", "wage_plan")

TABLE_SCHEMAS = {
    "truck_events": EVENTS_SCHEMA,
    "event_lines": FILE_LINES_SCHEMA,
    "event_messages": MESSAGES_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "driver_updates": build_schema(*DRIVERS_SCHEMA, run_date=DATE),
    "driver_contacts": build_schema(
        driver_id=BIGINT, email=STRING, phone=STRING, age=INT
    ),
    "timesheet": TIMESHEET_SCHEMA,
    "trucks": TRUCKS_SCHEMA,
    "truck_lines": FILE_LINES_SCHEMA,
    "truck_breakdowns": build_schema(truck_id=BIGINT, broke_down=INT),
}

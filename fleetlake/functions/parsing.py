"""Strict parsing of string fields.

Spark's casts also accept `+7`, `1e3`, `NaN` or a bare year, which would let malformed fields
through as valid values. Each field is therefore validated against an exact pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_TIMESTAMP = f"{_DATE} {_TIME}"
_ZONED_TIMESTAMP = _DATE + "T" + _TIME + r"\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_value(text: Column, data_type: DataType, zoned_times: bool = True) -> Column:
    """Parse `text` as `data_type`, returning null if it is not strictly valid.

    Timestamps must be `yyyy-MM-dd HH:mm:ss` in UTC or, if `zoned_times` is set, ISO 8601 with
    milliseconds and an offset.
    """
    match data_type:
        case StringType():
            return text
        case IntegralType():
            valid_text = F.when(_matches_pattern(text, _INTEGER), text)
        case FractionalType():
            valid_text = F.when(_matches_pattern(text, _DECIMAL), text)
        case DateType():
            valid_text = F.when(_matches_pattern(text, _DATE), text)
        case TimestampType():
            valid_text = F.when(
                _matches_pattern(text, _UTC_TIMESTAMP), F.concat(text, F.lit("Z"))
            )
            if zoned_times:
                valid_text = valid_text.when(
                    _matches_pattern(text, _ZONED_TIMESTAMP), text
                )
        case _:
            valid_text = text
    return valid_text.try_cast(data_type)

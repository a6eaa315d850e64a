"""Fault-tolerant CSV parsing and lossless CSV storage.

Input files are read as text, and a single regex splits lines of any length into fields. An
unbalanced quote therefore corrupts only its own line, large files stay splittable, and rejected
lines can be preserved verbatim.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fleetlake.functions.columns import with_pushdown_barrier
from fleetlake.functions.parsing import parse_value
from fleetlake.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from fleetlake.sources.files import repartition_for_write

# A Unicode noncharacter, for parser options that cannot be disabled and must never match the data.
_SENTINEL_CHAR = chr(0xFDD0)

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# `nullValue` is set to a string that never occurs in the data.
_LOSSLESS_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
LOSSLESS_READ_OPTIONS = {
    **_LOSSLESS_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": _SENTINEL_CHAR * 8,
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
}

# Multiline CSV, like gzip, is not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 2_000_000

_INFERRED_TYPES = (INT, BIGINT, DOUBLE)


@dataclass(frozen=True)
class Dialect:
    """Formatting rules for CSV fields.

    Attributes:
        escape: Character that escapes a quote inside a quoted field.
        trim: Whether to strip leading and trailing spaces from fields.
        null_word: String parsed as null, in addition to the empty field.
        max_chars: Maximum field length. A line with a longer field is malformed.
    """

    escape: str = '"'
    trim: bool = False
    null_word: str | None = None
    max_chars: int = 100


def _quoted_field_pattern(dialect: Dialect) -> str:
    """Build a regex that matches a quoted field and captures its contents in a single group.

    An unclosed quote extends to the end of the line. The pattern never backtracks.
    """
    padding = " *+" if dialect.trim else ""
    escape = re.escape(dialect.escape)
    return rf'{padding}"((?:{escape}"|[^"])*+)(?:"{padding}(?=,|\z)|\z)'


def _split_fields(line: Column, dialect: Dialect) -> Column:
    """Split a line into raw fields. Quotes that do not enclose a whole field are literal text."""
    pattern = f",({_quoted_field_pattern(dialect)}|[^,]*+)"
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)


def _unquote_field(raw_field: Column, dialect: Dialect) -> Column:
    pattern = rf"\A{_quoted_field_pattern(dialect)}"
    unquoted = F.replace(
        F.regexp_extract(raw_field, pattern, 1), F.lit(f'{dialect.escape}"'), F.lit('"')
    )
    text = F.when(
        raw_field.contains('"') & raw_field.rlike(pattern), unquoted
    ).otherwise(raw_field)
    return F.trim(text) if dialect.trim else text


def parse_lines(
    lines_df: DataFrame, schema: StructType, dialect: Dialect, with_texts: bool = False
) -> DataFrame:
    """Parse each `line` into typed columns and add a `fault` column with its error code.

    Unparseable values become null. `fault` is null for a valid line, otherwise the first match
    among `blank`, `field_count`, `too_long` and `bad_value`.

    Args:
        with_texts: Also add `texts`, a struct of the string values before type conversion.
    """
    line, raw_fields = F.col("line"), F.col("_fields")
    fields = {
        f"_text{i}": _unquote_field(F.get(raw_fields, i), dialect)
        for i in range(len(schema))
    }
    texts = [
        F.when(~F.col(name).isin("", dialect.null_word or ""), F.col(name))
        for name in fields
    ]
    values = [
        parse_value(text, field.dataType).alias(field.name)
        for text, field in zip(texts, schema)
    ]
    parse_failures = [
        text.isNotNull() & F.isnull(name) for text, name in zip(texts, schema.names)
    ]
    error_code = (
        F.when(F.trim(line) == "", "blank")
        .when(F.size(raw_fields) != len(schema), "field_count")
        .when(
            reduce(or_, (F.length(text) > dialect.max_chars for text in texts)),
            "too_long",
        )
        .when(reduce(or_, parse_failures), "bad_value")
    )
    texts_struct = F.struct(
        *(text.alias(name) for text, name in zip(texts, schema.names))
    )
    new_cols = [
        *schema.names,
        error_code.alias("fault"),
        *([texts_struct.alias("texts")] if with_texts else []),
    ]
    return (
        lines_df.withColumn("_fields", _split_fields(line, dialect))
        .withColumns(fields)
        .select("*", with_pushdown_barrier(*values))
        .select(*lines_df.columns, *new_cols)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = Dialect(trim=True),
) -> DataFrame:
    """Read one row per non-blank line, with nulls for missing or unparseable fields."""
    parsed_df = parse_lines(
        _read_lines(spark, path).where(F.trim("line") != ""), schema, dialect
    )
    return parsed_df.select(*schema.names)


def read_clean_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = Dialect(trim=True),
) -> DataFrame:
    """Read headerless CSV files, dropping malformed lines."""
    parsed_df = parse_lines(_read_lines(spark, path), schema, dialect)
    return parsed_df.where(F.isnull("fault")).select(*schema.names)


def find_header(
    lines_df: DataFrame, known: Sequence[str], dialect: Dialect = Dialect()
) -> tuple[str, list[str]] | None:
    """Return the header line and its column names, using the canonical spellings in `known`.

    The header is the line that starts with a known column and contains the most known columns, so
    line order and truncated headers do not affect detection. If `known` is empty, the first line is
    used.
    """
    canonical_names = {_normalize_column_name(name): name for name in known}
    if known:
        fields = F.split(F.lower(F.translate("line", '_"', "")), ",")
        first_field = F.lower(F.translate(F.substring_index("line", ",", 1), '_"', ""))
        match_count = F.size(F.array_intersect(fields, F.lit(list(canonical_names))))
        candidates_df = (
            lines_df.where(first_field.isin(list(canonical_names)))
            .groupBy("line")
            .count()
        )
        lines_df = candidates_df.orderBy(
            match_count.desc(), F.size(fields), F.desc("count"), F.desc("line")
        )
    columns = F.transform(
        _split_fields(F.col("line"), dialect),
        lambda field: _unquote_field(field, dialect),
    )
    header = lines_df.select("line", columns).first()
    return header and (
        header[0],
        [canonical_names.get(_normalize_column_name(name), name) for name in header[1]],
    )


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    required: Mapping[str, DataType] | None = None,
    dialect: Dialect = Dialect(),
    known: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files that share a header, inferring the schema and dropping malformed lines.

    Column names come from the header and types from the data. If no header is found, the result is
    an empty DataFrame with no columns.

    Args:
        required: Columns with a fixed type. A type mismatch in one of these makes the line
            malformed, whereas any other column falls back to string on a single invalid number.
        known: Additional column names to match in the header, ignoring case and underscores.
    """
    required = required or {}
    lines_df = _read_lines(spark, path)
    if not (header := find_header(lines_df, [*required, *known], dialect)):
        return lines_df.select().limit(0)
    header_line, names = header
    schema = build_schema(**{name: required.get(name, STRING) for name in names})
    parsed_df = parse_lines(
        lines_df.where(F.col("line") != header_line), schema, dialect
    )
    valid_df = parsed_df.where(F.isnull("fault")).select(*names)
    return _infer_numeric_types(
        valid_df, [name for name in names if name not in required]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert `df` to `schema`, dropping unparseable rows and filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}
    values = []
    for name, data_type in ((field.name, field.dataType) for field in schema):
        value = F.col(name) if name in source_types else F.lit(None).cast(data_type)
        if source_types.get(name, data_type) != data_type:
            value = parse_value(value.cast(STRING), data_type)
            df = df.where(F.isnull(name) | value.isNotNull())
        values.append(value.alias(name))
    return df.select(*values)


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _infer_numeric_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast each string column to the narrowest numeric type that round-trips all its values."""
    if not columns:
        return df

    def is_lossless_cast(name: str, data_type: DataType) -> Column:
        return F.bool_and(
            F.col(name).try_cast(data_type).cast(STRING).eqNullSafe(F.col(name))
        )

    cast_checks = df.agg(
        *(
            F.array(
                *(is_lossless_cast(name, data_type) for data_type in _INFERRED_TYPES)
            )
            for name in columns
        )
    ).first()
    return df.withColumns(
        {
            name: F.col(name).try_cast(_INFERRED_TYPES[lossless_flags.index(True)])
            for name, lossless_flags in zip(columns, cast_checks)
            if True in lossless_flags
        }
    )


def write_delimited(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write CSV files that round-trip losslessly when read with `LOSSLESS_READ_OPTIONS`."""
    writer = repartition_for_write(df, partition_by).write
    writer.options(maxRecordsPerFile=_ROWS_PER_FILE, partitionOverwriteMode="static")
    writer.save(
        path, "csv", mode, list(partition_by), **_LOSSLESS_WRITE_OPTIONS, **options
    )

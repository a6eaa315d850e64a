"""Geospatial expressions for positions, distances and grid cells. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
EARTH_RADIUS_MILES = 3958.8

# Enough bits to cover 360 degrees of longitude at up to 10,000 cells per degree.
_ROW_BITS = 22


def has_valid_position() -> Column:
    """Return whether the position is in range and not (0, 0), which devices send with no GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    not_null = latitude.isNotNull() & longitude.isNotNull()
    return not_null & in_range & ((latitude != 0) | (longitude != 0))


def position() -> Column:
    """Return a struct of `latitude` and `longitude`, which sorts by latitude first."""
    return F.struct("latitude", "longitude")


def haversine_distance(a: Column, b: Column, radius: float) -> Column:
    """Return the haversine distance between two position structs. Coordinates must be non-null."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    cos_lat_product = F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * radius * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(point: Column, radius: float) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred x, y and z, avoiding antimeridian and pole edge cases."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    xy_radius = radius * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        radius * F.sin(latitude),
    )


def grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return `cell_y` and `cell_x` for the row's position, which must be valid."""
    return (
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )


def cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Encode cell coordinates as a unique id that sorts by y, then x."""
    return F.shiftleft(cell_y.cast("long"), _ROW_BITS) + cell_x + (1 << (_ROW_BITS - 1))


def cell_coordinates(cell: Column) -> tuple[Column, Column]:
    """Decode a `cell_id` into `cell_y` and `cell_x`."""
    cell_x = cell.bitwiseAND((1 << _ROW_BITS) - 1) - (1 << (_ROW_BITS - 1))
    return (
        F.shiftright(cell, _ROW_BITS).cast("int").alias("cell_y"),
        cell_x.cast("int").alias("cell_x"),
    )


def cell_neighbourhood(cell: Column) -> Column:
    """Return an array of the given `cell_id` and the ids of its eight neighbours."""
    offsets = (-1, 0, 1)
    return F.array(
        *(cell + ((dy << _ROW_BITS) + dx) for dy in offsets for dx in offsets)
    )


def format_decimal(value: Column) -> Column:
    """Format a double as its shortest decimal, with at least one decimal place and no exponent."""
    text = value.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(text, r"^-|\.|0*E.*", "")
    negative_exp_text = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    positive_exp_text = F.overlay(padded, F.lit("."), exponent + 2, 0)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(
        sign, F.when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def geo_point() -> Column:
    """Return a `latitude,longitude` string, which search engines can index as a geo point."""
    return F.concat(
        format_decimal(F.col("latitude")),
        F.lit(","),
        format_decimal(F.col("longitude")),
    )

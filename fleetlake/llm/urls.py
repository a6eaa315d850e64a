"""Column expressions for parsing and tokenising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _part(url_col: str, group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PATTERN, group_idx), F.lit(""))


def url_host(url_col: str = "url") -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return F.translate(
        _part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url_col: str = "url") -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string if there is none."""
    return _part(url_col, 2)


def url_tokens(url_col: str = "url") -> Column:
    """Extract distinct alphabetic tokens from host, path and query in order, e.g. `host:casino`."""
    tagged_parts = (
        F.regexp_replace(
            F.lower(_part(url_col, group_idx)), r"(\p{L}+)", f" {part_name}:$1"
        )
        for group_idx, part_name in enumerate(("host", "path", "query"), 1)
    )
    return F.array_distinct(
        F.regexp_extract_all(F.concat(*tagged_parts), F.lit(r" ([a-z]+:\p{L}+)"))
    )

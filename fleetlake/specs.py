"""Plain DuckDB SQL that states what each query returns, without regard to scale.

The files lie in the `sql` folder of the query's package, and the tests compare the two. In a file,
`$name` stands for the result of the file of that name.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "streaming")


def load_spec_sql(name: str) -> str:
    """The statement in `name.sql`, with the files it builds on filled in as subqueries."""
    for package in _PACKAGES:
        source = files("fleetlake") / package / "sql" / f"{name}.sql"
        if source.is_file():
            text = source.read_text(encoding="utf-8")
            return re.sub(
                r"\$([a-z]\w+)", lambda part: f"(\n{load_spec_sql(part[1])})", text
            )
    raise KeyError(f"no SQL states {name}")

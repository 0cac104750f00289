"""Single-node DuckDB reference queries for every job that can be expressed in SQL.

The library never runs these queries. They specify each result exactly, and the tests compare the
Spark jobs against them. Tables must be registered as views under their export names.
"""

import re
from importlib.resources import files


def expand_sql_parts(statement: str) -> str:
    """Replace each `{name}` placeholder in a statement with the shared SQL fragment in `parts/name.sql`."""

    def read_fragment(placeholder: re.Match) -> str:
        return (
            (files(__name__) / "parts" / f"{placeholder[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{([a-z_]+)\}", read_fragment, statement)


def load_statements() -> dict[str, str]:
    """Return each job's SQL with placeholders expanded, keyed by job name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): expand_sql_parts(
            file.read_text(encoding="utf-8")
        )
        for file in sql_files
    }

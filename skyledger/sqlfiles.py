"""Load the DuckDB SQL stored alongside the queries as independent reference implementations."""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_paths() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining each ``$ref`` placeholder as a subquery."""
    template = Template(sql_paths()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )

"""Independent DuckDB reference queries that tests use to verify job output.

Each query is stored as NAME.sql next to its job's code and reads the input tables as views. An `$other`
placeholder expands to the query in other.sql as a parenthesized subquery.
"""

from pathlib import Path
from string import Template

PACKAGE_ROOT = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load a query by name and recursively expand its placeholders."""
    paths = list(PACKAGE_ROOT.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery: f"(\n{load_sql(subquery)})"
            for subquery in template.get_identifiers()
        }
    )

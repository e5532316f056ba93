"""Independent DuckDB SQL specs of the expected query results. Tests compare each query against its spec.

Each spec lives in the ``sql`` directory next to the query's code. It references input tables by name, and can
include another spec as a subquery with a ``$name`` placeholder.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return set(_find_sql_files())


def load_sql_spec(name: str) -> str:
    """Load the named SQL spec, recursively inlining referenced specs as subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_spec(ref)})" for ref in template.get_identifiers()}
    )

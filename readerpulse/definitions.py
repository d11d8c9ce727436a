"""Reference SQL definitions for the jobs.

Each job package has a ``sql`` folder with one DuckDB query per definition, written against the
source tables. The queries favour readability over performance: analysts use them as metric
definitions, and the tests validate the Spark jobs against them. A query can reference another
as a subquery with ``${name}``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load the named query, recursively inlining referenced definitions as subqueries."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)

"""Reference SQL for cross-checking Spark query results with DuckDB.

Each query's SQL is in `sql/<query name>.sql` next to its module. It reads the three input tables
through the common table expressions in `sources/sql`, which share no logic with the Spark code.
"""

import re
import sys
from collections.abc import Callable
from pathlib import Path
from string import Template

_VIEWS_DIR = Path(__file__).parent / "sources" / "sql"

# Column-cleaning macros such as AS_NUMBER(area). They are expanded inline so that each statement
# runs standalone, without first creating the macros in DuckDB.
_SQL_MACROS = {
    "AS_TEXT": "CASE WHEN $x NOT IN ('', 'None', 'none') THEN $x END",
    "AS_NUMBER": (
        "CASE WHEN regexp_full_match($x, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(TRY_CAST($x AS DOUBLE)) THEN TRY_CAST($x AS DOUBLE) END"
    ),
}


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    path = (
        Path(sys.modules[query.__module__].__file__).parent
        / "sql"
        / f"{query.__name__}.sql"
    )
    return prepend_views(path.read_text()) if path.exists() else None


def prepend_views(statement: str) -> str:
    """Prepend the referenced `archive_*`, `feed_*` and `file_*` views as CTEs and expand macros."""
    members_template = Template((_VIEWS_DIR / "members.sql").read_text())
    views = [
        f"{(_VIEWS_DIR / f'{source}.sql').read_text().rstrip()},\n{members_template.substitute(source=source)}"
        for source in ("archive", "feed", "file")
        if re.search(rf"(FROM|JOIN) {source}_", statement)
    ]
    full_sql = (
        f"WITH\n{','.join(views)}SELECT * FROM (\n{statement})" if views else statement
    )
    return re.sub(
        rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)",
        lambda match: Template(_SQL_MACROS[match[1]]).substitute(x=match[2]),
        full_sql,
    )

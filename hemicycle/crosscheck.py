"""DuckDB reference SQL for validating query results on a small copy of the data.

Each package stores its SQL in ``sql/<query>.sql``. The statements expect the raw tables as views, and
may use the CTEs defined in ``silver/sql/_cleaned_tables.sql`` and these macros:

- ``time_text(column)`` and ``money(column)`` parse the source's timestamps and monetary amounts;
- ``result_of(package.query)`` inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_MACROS = {
    "time_text": r"""(CASE WHEN regexp_full_match({0},
            '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?([+-]\d\d:[0-5]\d)?)?')
            AND NOT starts_with({0}, '0000')
        THEN try_cast(regexp_replace({0}, '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract({0}, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
            + coalesce(try_cast(regexp_extract({0}, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        END)""",
    "money": "try_cast(cast({0} AS VARCHAR) AS DECIMAL(18, 2))",
}


def load_query_sql(package: str, query: str) -> str:
    """Return the standalone SQL for a package's query, such as ``("analytics", "monthly_spend")``."""
    return build_standalone_sql(_read_sql_file(package, query))


def list_sql_queries(package: str) -> list[str]:
    """List a package's queries that have reference SQL. Underscore-prefixed files are fragments and are skipped."""
    entries = (files("hemicycle") / package / "sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if not entry.name.startswith("_")
    )


def build_standalone_sql(sql: str) -> str:
    """Prepend the shared CTEs to a statement and expand its macros."""
    return _expand_macros(
        f"WITH\n{_read_sql_file('silver', '_cleaned_tables')}SELECT * FROM (\n{sql})"
    )


def _read_sql_file(package: str, query: str) -> str:
    return (files("hemicycle") / package / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def _expand_macros(sql: str) -> str:
    sql = re.sub(
        r"\b(time_text|money)\(([\w.]+)\)",
        lambda match: _SQL_MACROS[match[1]].format(match[2]),
        sql,
    )
    return re.sub(
        r"\bresult_of\((\w+)\.(\w+)\)",
        lambda match: f"(\n{_expand_macros(_read_sql_file(match[1], match[2]))})",
        sql,
    )

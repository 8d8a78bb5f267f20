"""Reference SQL definitions of each job's expected output, written for DuckDB.

A job's definition is the `<job>.sql` file next to its module. It favours clarity over speed, uses
the job's default options, and expects each warehouse table as a view. The tests compare every job
against its definition. Definitions can reference the shared relations in this directory by name,
and use these macros:

    STRIP(column)      the text without leading or trailing whitespace
    CARD(column)       the card number, or null
    NUMBER(column)     the finite number, or null
    CODE(column)       the integer value, or null
    TRUNCATED(column)  the number truncated to an integer, or null
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"
_DECIMAL_CAST_SQL = "try_cast(STRIP({0}) AS DECIMAL(38, 19))"
_SQL_MACROS = {
    "CODE": "CASE WHEN TRUNCATED({0}) = "
    + _DECIMAL_CAST_SQL
    + " THEN TRUNCATED({0}) END",
    "TRUNCATED": (
        "CASE WHEN NUMBER({0}) IS NOT NULL THEN try_cast(trunc("
        + _DECIMAL_CAST_SQL
        + ") AS BIGINT) END"
    ),
    "NUMBER": (
        r"CASE WHEN regexp_full_match(STRIP({0}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        " AND isfinite(try_cast(STRIP({0}) AS DOUBLE)) THEN try_cast(STRIP({0}) AS DOUBLE) END"
    ),
    "CARD": (
        r"CASE WHEN regexp_full_match(STRIP({0}), '\d{1,18}')"
        " THEN try_cast(STRIP({0}) AS BIGINT) END"
    ),
    "STRIP": "regexp_replace({0}, '^"
    + _WHITESPACE_PATTERN
    + "|"
    + _WHITESPACE_PATTERN
    + "$', '', 'g')",
}


def load_sql_definition(job: Callable) -> str | None:
    """Return the job's definition as one statement, or None if it has no SQL equivalent."""
    return _load_job_sql(job, f"{job.__name__}.sql")


def load_facts_sql(job: Callable) -> str | None:
    """Return the definition of a model job's non-learned output columns, or None if absent."""
    return _load_job_sql(job, f"{job.__name__}_facts.sql")


def _load_job_sql(job: Callable, file_name: str) -> str | None:
    path = Path(inspect.getfile(job)).with_name(file_name)
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_sql(query: str) -> str:
    """Prepend the shared relations that `query` references as CTEs, and expand the macros."""
    shared_relations = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }
    ctes = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?i)\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_relations and name not in ctes:
                collect_ctes(shared_relations[name])
                ctes[name] = f"{name} AS (\n{shared_relations[name]})"

    collect_ctes(query)
    if ctes:
        query = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
    for name, body in _SQL_MACROS.items():
        template = body.replace("\\", "\\\\").replace("{0}", r"\1")
        query = re.sub(rf"\b{name}\(([\w.]+)\)", f"({template})", query)
    return query

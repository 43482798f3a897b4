"""DuckDB statements of what the queries return, written independently of them to check them.

Each ``sql/<query>.sql`` beside the queries reads the register's tables as views. It may also use
the shared views below and those of ``export_records.sql``, which are put in front of it.
"""

import re
from pathlib import Path
from string import Template

from rowloom.register import EXPORT_FIELDS

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]
_SHARED_VIEWS = ("pairs", "readings", "person_versions")
_VALUE_EXPRS = {
    "bigint": "long_value",
    "double": "coalesce(double_value, long_value)",
    "string": "string_value",
    "boolean": "boolean_value",
}


def _read_sql(name: str) -> str:
    for folder in _SQL_DIRS:
        if (path := folder / f"{name}.sql").exists():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"there is no SQL for {name}")


def _render_export_views(export: str) -> str:
    columns = (
        f"any_value({_VALUE_EXPRS[column_type]}) FILTER (field = '{field}') AS {field}"
        for field, column_type in EXPORT_FIELDS[export].items()
    )
    return Template(_read_sql("export_records")).substitute(
        export=export, columns=", ".join(columns)
    )


def with_views(query: str) -> str:
    """A statement with the shared views that it uses defined in front."""
    views = [
        _read_sql(name)
        for name in _SHARED_VIEWS
        if re.search(rf"(FROM|JOIN) {name}\b", query)
    ]
    text = query + "".join(views)
    used = [
        e
        for e in EXPORT_FIELDS
        if re.search(rf"\b{e}_(records|fields|members)\b", text)
    ]
    views = [*map(_render_export_views, used), *views]
    return f"WITH {', '.join(views)} SELECT * FROM ({query})" if views else query


def get_check_sql(query: str) -> str:
    """The complete statement for a query's name."""
    return with_views(_read_sql(query))

"""Helpers for quoting identifiers and escaping literals in SQL expressions."""

from collections import Counter
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column or field name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped because Spark expands ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def join_quoted_names(names: Iterable[str]) -> str:
    """Quote names and join them with commas."""
    return ", ".join(map(quoted, names))


def prefix_name(namespace: str | None, name: str) -> str:
    """Return ``<namespace>_<name>``, or just ``name`` if ``namespace`` is None."""
    return name if namespace is None else f"{namespace}_{name}"


def require_distinct(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"column names must differ by more than case: {', '.join(duplicates)}"
        )


def fail_if(condition: str, message_expr: str) -> str:
    """Build a filter that fails the job if any row matches ``condition``, else keeps all rows.

    Unlike a column, a filter is never pruned. Including the partition ID makes it non-deterministic,
    which prevents pushdown past joins or other filters, so it checks exactly its input rows.
    """
    full_message = f"concat({message_expr}, ' (partition ', spark_partition_id(), ')')"
    return f"if({condition}, raise_error({full_message}) IS NULL, true)"


def join_non_null(exprs: Iterable[str]) -> str:
    """Join non-null string expressions with commas, returning null if there are none."""
    return f"nullif(concat_ws({', '.join([literal(','), *exprs])}), '')"


def join_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels whose conditions are true, or null if none match."""
    return join_non_null(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )

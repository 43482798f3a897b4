"""Dictionaries that map integer ids to labels, and lookups that replace ids in place.

No broadcast hint is used. Spark broadcasts a dictionary whose estimated or measured size is under
its threshold, and otherwise shuffles it and splits skewed partitions.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import fail_if, literal, prefix_name, quoted
from rowloom.operators.aggregates import MetricsObserver, aggregate
from rowloom.operators.joins import join_aggregates, require_integer
from rowloom.operators.records import parse_records
from rowloom.session import run_concurrently
from rowloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lookup:
    """A lookup that replaces ids in ``fields`` with ``label`` from ``table``, joined on ``key``."""

    table: str
    key: str
    label: str
    fields: tuple[str, ...] = ()


def audit_dictionary(
    lines: DataFrame, lookup: Lookup, *, strict: bool = False
) -> DataFrame:
    """Return ``id``, ``label``, ``record_count`` and ``fault`` for each id in an export.

    An id gets a label only if its records have exactly one distinct string label. Otherwise
    ``fault`` is ``no_label`` or ``conflict``. With ``strict``, a duplicate id, or an id or label of
    the wrong type, fails the job.
    """
    fields = {lookup.key: "bigint", lookup.label: "variant" if strict else "string"}
    records = parse_records(
        lines.select("line"), fields, "", key=lookup.key, strict=strict
    )
    key, label = (quoted(prefix_name("", field)) for field in fields)
    if strict:
        message = literal(f"a {lookup.label} in {lookup.table} is not a string: ")
        is_invalid = f"schema_of_variant({label}) != 'STRING'"
        records = records.filter(fail_if(is_invalid, f"concat({message}, line)"))
    audit_df = aggregate(
        records.selectExpr(f"{key} AS id", f"string({label}) AS label").filter(
            "id IS NOT NULL"
        ),
        ["id"],
        "if(min(label) = max(label), min(label), NULL) AS label",
        "count(*) AS record_count",
        """CASE WHEN min(label) IS NULL THEN 'no_label'
                WHEN min(label) != max(label) THEN 'conflict' END AS fault""",
    )
    if strict:
        message = literal(f"{lookup.table} repeats the id ")
        audit_df = audit_df.filter(
            fail_if("record_count > 1", f"concat({message}, id)")
        )
    return audit_df


def build_dictionary(
    lines: DataFrame, lookup: Lookup, *, strict: bool = False
) -> DataFrame:
    """Return ``id`` and ``label`` for each id in an export that has exactly one distinct label."""
    audit_df = audit_dictionary(lines, lookup, strict=strict)
    return audit_df.filter("fault IS NULL").select("id", "label")


def load_dictionary(
    lines: DataFrame, lookup: Lookup, *, strict: bool = False
) -> DataFrame:
    """Materialize a dictionary and log counts of duplicate, conflicting and unlabelled ids."""
    observer = MetricsObserver(
        audit_dictionary(lines, lookup, strict=strict),
        "count_if(record_count > 1) AS repeated_ids",
        "count_if(fault = 'conflict') AS conflicting_ids",
        "count_if(fault = 'no_label') AS unlabelled_ids",
    )
    dictionary = materialize(
        observer.rows.filter("fault IS NULL").select("id", "label"), "dictionary"
    )
    if any((metrics := observer.read()).values()):
        log.warning(
            "dictionary %s (%s to %s): %s",
            lookup.table,
            lookup.key,
            lookup.label,
            metrics,
        )
    return dictionary


def replace_ids(df: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Replace ids with labels. Each column's dictionary needs a unique ``id`` and a ``label``.

    Ids without a label are cast to strings, and nulls stay null. The row count is unchanged.
    """
    for column, dictionary in dictionaries.items():
        require_integer(df, column)
        labels = dictionary.selectExpr(f"id AS {quoted(column)}", "label AS _label")
        label = F.expr(f"coalesce(_label, string({quoted(column)}))")
        df = (
            join_aggregates(df, column, labels, "left")
            .withColumn(column, label)
            .drop("_label")
        )
    return df


def _last_lookup_per_field(lookups: Sequence[Lookup]) -> dict[str, Lookup]:
    return {field: lookup for lookup in lookups for field in lookup.fields}


def apply_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    get_dictionary: Callable[[Lookup], DataFrame],
    *,
    namespace: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Apply lookups to the fields of a namespace. The last lookup for a field takes precedence.

    ``get_dictionary`` is called once per active lookup. The ``key`` field must stay an integer.
    """
    by_field = _last_lookup_per_field(lookups)
    if key in by_field:
        raise ValueError(f"the key {key} cannot be replaced by a label")
    active = dict.fromkeys(by_field.values())
    loaded = dict(
        zip(active, run_concurrently(df.sparkSession, get_dictionary, active))
    )
    by_column = {
        prefix_name(namespace, field): loaded[lookup]
        for field, lookup in by_field.items()
    }
    return replace_ids(df, by_column)


def find_lookup_misses(
    df: DataFrame, lookups: Sequence[Lookup], read_lines: Callable[[str], DataFrame]
) -> DataFrame:
    """Return ``field``, ``missed_id``, ``cause`` and ``record_count`` for ids with no label.

    ``cause`` is ``absent``, ``no_label`` or ``conflict``. Ids are aggregated before the join, so
    the table is scanned once and only distinct ids are shuffled.
    """
    by_field = _last_lookup_per_field(lookups)
    indices = {
        lookup: index for index, lookup in enumerate(dict.fromkeys(by_field.values()))
    }
    stack_args = ", ".join(
        f"{literal(f)}, {indices[by_field[f]]}, bigint({quoted(f)})" for f in by_field
    )
    unpivoted = df.selectExpr(
        f"stack({len(by_field)}, {stack_args}) AS (field, lookup, id)"
    )
    id_counts = aggregate(
        unpivoted.filter("id IS NOT NULL"),
        ["field", "lookup", "id"],
        "count(*) AS uses",
    )
    audit_dfs = (
        audit_dictionary(read_lines(lookup.table), lookup).selectExpr(
            f"{index} AS lookup", "id", "coalesce(fault, 'none') AS fault"
        )
        for lookup, index in indices.items()
    )
    return (
        id_counts.join(reduce(DataFrame.union, audit_dfs), ["lookup", "id"], "left")
        .filter("fault IS DISTINCT FROM 'none'")
        .selectExpr(
            "field",
            "id AS missed_id",
            "coalesce(fault, 'absent') AS cause",
            "uses AS record_count",
        )
    )

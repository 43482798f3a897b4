"""Field-level last-write-wins merging of change records, and snapshot comparison.

Every value is stored with the sequence value (*stamp*) of the record that set it, and the highest
stamp wins. Merging is therefore commutative, associative and idempotent, and all changes to a hot
key are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from rowloom.functions.sql import join_matching_labels, join_quoted_names, quoted
from rowloom.operators.aggregates import aggregate
from rowloom.operators.joins import filter_valid_keys


def _stamp_column(column: str) -> str:
    return quoted(f"{column}_stamp")


@dataclass(frozen=True)
class LatestValues:
    """Defines a table with one row per ``key``, holding the latest non-null value of each column.

    ``summaries`` maps each additional column to a mergeable aggregate function, such as ``sum`` or
    ``max``, and its per-record input expression.
    """

    key: str
    columns: Sequence[str]
    summaries: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def of(self, records: DataFrame, sequence_expr: str) -> DataFrame:
        """Reduce change records, ordered by ``sequence_expr``, to one row per key."""
        stamps = (
            f"{sequence_expr} AS {_stamp_column(column)}" for column in self.columns
        )
        inputs = (
            f"{expr} AS {quoted(name)}" for name, (_, expr) in self.summaries.items()
        )
        return self.combine(
            filter_valid_keys(records, self.key).selectExpr("*", *stamps, *inputs)
        )

    def combine(self, *dfs: DataFrame) -> DataFrame:
        """Merge DataFrames that already have stamp columns into one row per key."""
        union_df = reduce(DataFrame.unionByName, dfs)
        agg_exprs = []
        for column in self.columns:
            value = quoted(column)
            stamp = _stamp_column(column)
            latest = f"max(if({value} IS NULL, NULL, struct({stamp} AS stamp, {value} AS value)))"
            agg_exprs += [f"{latest}.value AS {value}", f"{latest}.stamp AS {stamp}"]
        for column, (agg_fn, _) in self.summaries.items():
            agg_exprs.append(f"{agg_fn}({quoted(column)}) AS {quoted(column)}")
        return aggregate(union_df, [quoted(self.key)], *agg_exprs)


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row of each key, along with the key's ``record_count``.

    Rows are ordered by ``order_by``, nulls first. This uses an aggregate rather than a window, so
    hot keys are partially aggregated before the shuffle.
    """
    latest = f"max(struct({join_quoted_names(dict.fromkeys([*order_by, *columns]))}))"
    values = (f"{latest}.{column} AS {column}" for column in map(quoted, columns))
    return aggregate(
        filter_valid_keys(df, key), [quoted(key)], *values, "count(*) AS record_count"
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between two snapshots of a table in which ``key`` is unique.

    ``difference`` is ``inserted``, ``deleted`` or ``updated``, and ``changed_fields`` lists the
    columns changed by an update. ``old`` and ``new`` hold the two rows as structs.
    """
    before = old.selectExpr(quoted(key), f"struct({join_quoted_names(columns)}) AS old")
    after = new.selectExpr(quoted(key), f"struct({join_quoted_names(columns)}) AS new")
    changed = {c: f"old.{quoted(c)} IS DISTINCT FROM new.{quoted(c)}" for c in columns}
    return (
        before.join(after, key, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            quoted(key),
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS difference""",
            f"if(old IS NULL OR new IS NULL, NULL, {join_matching_labels(changed)}) AS changed_fields",
            "old",
            "new",
        )
    )

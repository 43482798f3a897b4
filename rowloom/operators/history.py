"""SCD Type 2 version history, and as-of joins of events to the version valid at event time.

Both scan each key's rows in time order, so an event is never joined to all versions of its key.
A key normally forms one *run*, sorted by a single task. A hot key is range-partitioned by time into
runs on many tasks, and state is propagated between runs through one summary row per run.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import join_quoted_names, quoted, require_distinct
from rowloom.operators.aggregates import aggregate
from rowloom.operators.joins import filter_valid_keys, require_integer
from rowloom.operators.skew import HOT_KEY_ROWS, find_hot_keys, sort_into_runs
from rowloom.session import get_shuffle_partitions
from rowloom.sources.scratch import materialize

_UNSPLIT_RUN_ID = -1
_WITHIN_RUN_WINDOW = "PARTITION BY key, _run ORDER BY time"
_ACROSS_RUNS_WINDOW = "PARTITION BY key ORDER BY _run"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _assign_runs(
    df: DataFrame, order_by: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Add a ``_run`` id that is non-decreasing within each key when sorted by ``order_by``."""
    unsplit_df = df.withColumn("_run", F.lit(_UNSPLIT_RUN_ID))
    hot_keys = list(find_hot_keys([(df, "key")], hot_key_rows))
    if not hot_keys:
        return unsplit_df
    is_hot = F.col("key").isin(hot_keys)
    split_df = sort_into_runs(
        df.filter(is_hot), ["key", *order_by], get_shuffle_partitions(df.sparkSession)
    )
    return unsplit_df.filter(~is_hot).unionByName(split_df.drop("_serial"))


def _with_cross_run_windows(
    df: DataFrame, agg_exprs: Iterable[str], window_exprs: Iterable[str]
) -> DataFrame:
    """Add ``window_exprs`` computed over each key's per-run aggregates; null for unsplit keys."""
    runs = aggregate(
        df.filter(f"_run != {_UNSPLIT_RUN_ID}"), ["key", "_run"], *agg_exprs
    )
    # Safe to broadcast: runs end only at hot-key or partition boundaries, so there are fewer runs
    # than hot keys plus partitions.
    return df.join(
        F.broadcast(runs.selectExpr("key", "_run", *window_exprs)),
        ["key", "_run"],
        "left",
    )


def _last_non_null_expr(value: str, sequence_expr: str) -> str:
    return f"max(if({value} IS NULL, NULL, struct({sequence_expr} AS stamp, {value} AS value))).value"


def _with_previous_values(
    df: DataFrame, names: Sequence[str], window: str = _WITHIN_RUN_WINDOW
) -> DataFrame:
    """Add ``earlier_<name>``, the last non-null value in the preceding rows of the same key."""
    with_carryover = _with_cross_run_windows(
        df,
        (f"{_last_non_null_expr(name, 'time')} AS {name}" for name in names),
        (
            f"last({name}, true) OVER ({_ACROSS_RUNS_WINDOW} {_PRECEDING_ROWS_FRAME}) AS carried_{name}"
            for name in names
        ),
    )
    previous_exprs = (
        f"coalesce(last({name}, true) OVER ({window} {_PRECEDING_ROWS_FRAME}), carried_{name}) AS earlier_{name}"
        for name in names
    )
    return with_carryover.selectExpr(*df.columns, *previous_exprs)


def build_version_history(
    records: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
    sequence_expr: str,
    *,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key.

    The result has ``key``, ``version_no``, ``valid_from``, ``valid_to`` and ``columns``. A record
    updates only its non-null columns, and ``sequence_expr`` orders records with the same timestamp.
    Records with a null timestamp form the first version, which has a null ``valid_from``. No-op
    updates do not create a version, and the latest version has a null ``valid_to``. Records without
    a key are ignored.
    """
    aliases = {f"value{i}": quoted(column) for i, column in enumerate(columns)}
    updates = aggregate(
        filter_valid_keys(records, key),
        [f"{quoted(key)} AS key", f"{quoted(time_column)} AS time"],
        "count(*) AS records",
        *(
            f"{_last_non_null_expr(column, sequence_expr)} AS {alias}"
            for alias, column in aliases.items()
        ),
    )
    runs = _assign_runs(materialize(updates, "moments"), ["time"], hot_key_rows)
    change_exprs = (
        f"{alias} IS NOT NULL AND NOT {alias} <=> earlier_{alias}" for alias in aliases
    )
    is_new_version = " OR ".join(["earlier_records IS NULL", *change_exprs])
    versions = _with_cross_run_windows(
        _with_previous_values(runs, ["records", *aliases]).filter(is_new_version),
        ["count(*) AS starts", "min(time) AS first_start"],
        [
            f"sum(starts) OVER ({_ACROSS_RUNS_WINDOW} {_PRECEDING_ROWS_FRAME}) AS earlier_starts",
            f"lead(first_start) OVER ({_ACROSS_RUNS_WINDOW}) AS next_start",
        ],
    )
    return versions.selectExpr(
        f"key AS {quoted(key)}",
        f"row_number() OVER ({_WITHIN_RUN_WINDOW}) + coalesce(earlier_starts, 0) AS version_no",
        "time AS valid_from",
        f"coalesce(lead(time) OVER ({_WITHIN_RUN_WINDOW}), next_start) AS valid_to",
        *(
            f"coalesce({alias}, earlier_{alias}) AS {column}"
            for alias, column in aliases.items()
        ),
    )


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    event_key: str,
    history_key: str,
    time_column: str,
    *,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join each event to the version of its key where ``valid_from <= event time < valid_to``.

    Each event appears exactly once. A null bound is unbounded, and a key's validity periods must
    not overlap. All ``history`` columns except its key and bounds are added; they are null if no
    version matches or the event's key or time is null. Both inputs are read more than once, so
    materialize them first.
    """
    require_integer(events, event_key)
    state_columns = [
        c for c in history.columns if c not in (history_key, "valid_from", "valid_to")
    ]
    require_distinct([*events.columns, *state_columns])
    periods = filter_valid_keys(history, history_key).filter(
        "coalesce(valid_from < valid_to, true)"
    )
    versions = periods.selectExpr(
        f"{quoted(history_key)} AS key",
        "valid_from AS time",
        f"struct(valid_to, struct({join_quoted_names(state_columns)}) AS state) AS version",
    )
    keyed_events = events.selectExpr(
        f"{quoted(event_key)} AS key",
        f"{quoted(time_column)} AS time",
        "struct(*) AS event",
    )
    is_joinable = F.expr("key IS NOT NULL AND time IS NOT NULL")
    timeline = versions.unionByName(
        keyed_events.filter(is_joinable), allowMissingColumns=True
    )
    # Sort versions before events with the same timestamp, so that valid_from is inclusive.
    runs = _assign_runs(timeline, ["time", "version IS NULL"], hot_key_rows)
    filled_df = _with_previous_values(
        runs, ["version"], f"{_WITHIN_RUN_WINDOW}, version IS NULL"
    )
    state_expr = (
        "if(earlier_version.valid_to <= time, NULL, earlier_version.state) AS state"
    )
    joined_df = filled_df.filter("version IS NULL").selectExpr("event", state_expr)
    unjoinable_df = keyed_events.filter(~is_joinable).select("event")
    return joined_df.unionByName(unjoinable_df, allowMissingColumns=True).select(
        "event.*", "state.*"
    )

"""Build current and historical person tables by applying change records to the person export.

Records for each ID are applied in order: export lines by ``line_id``, then changes by
``changed_at`` (nulls first) and ``line_id``. Each field takes its latest non-null value.
"""

from pyspark.sql import DataFrame

from rowloom.jobs.loader import log_faults
from rowloom.operators.aggregates import MetricsObserver
from rowloom.operators.changes import LatestValues
from rowloom.operators.history import join_as_of, build_version_history
from rowloom.operators.records import quality_count_exprs, parse_records
from rowloom.register import KEY, get_export_fields, parse_keyed_records
from rowloom.sources.scratch import materialize, scratch_scope
from rowloom.sources.targets import LoadId, Target

FIELDS = ("nome", "doc", "score", "city")
COLUMNS = tuple(f"pessoa_{field}" for field in FIELDS)
RECORD_ORDER = "struct(is_change, pessoa_changed_at, line_id)"
# A person is flagged as inserted if all of their records are change records.
CURRENT_PERSONS = LatestValues("pessoa_id", COLUMNS, {"inserted": ("min", "is_change")})


def parse_person_records(lines_df: DataFrame) -> DataFrame:
    """Parse person export lines into records that sort before all change records."""
    records_df = parse_records(lines_df, get_export_fields("pessoa", *FIELDS), "pessoa")
    return records_df.selectExpr(
        "*", "bigint(NULL) AS pessoa_changed_at", "false AS is_change"
    )


def parse_change_records(lines_df: DataFrame) -> DataFrame:
    """Parse change lines into records in the ``pessoa`` namespace."""
    fields = get_export_fields("pessoa_changes", *FIELDS, "changed_at")
    records_df = parse_records(lines_df, fields, "pessoa", key=KEY)
    return records_df.selectExpr("* EXCEPT (line)", "true AS is_change")


def load_persons(target: Target, lines_df: DataFrame) -> None:
    """Create or replace the table from the person export."""
    target.write(CURRENT_PERSONS.of(parse_person_records(lines_df), RECORD_ORDER))


def merge_records(
    target: Target,
    latest_values: LatestValues,
    records_df: DataFrame,
    load_id: LoadId | None = None,
) -> None:
    """Upsert records into the target, reading and writing only the affected persons."""
    with scratch_scope(target.spark):
        changes_df = materialize(latest_values.of(records_df, RECORD_ORDER), "changes")
        existing_df = target.read(only=changes_df.select(latest_values.key))
        target.upsert(
            latest_values.combine(existing_df, changes_df),
            [latest_values.key],
            load=load_id,
        )


def merge_changes(target: Target, lines_df: DataFrame) -> dict[str, int]:
    """Upsert change records by person ID and return input line counts.

    The merge is idempotent, and a failure leaves the table unchanged.
    """
    observer = MetricsObserver(parse_change_records(lines_df), *quality_count_exprs())
    merge_records(target, CURRENT_PERSONS, observer.rows)
    counts = observer.read()
    log_faults("pessoa_changes", counts)
    return counts


def load_history(
    target: Target, person_lines_df: DataFrame, change_lines_df: DataFrame
) -> None:
    """Create or replace the person history table (SCD Type 2), with a validity period per version."""
    columns = ("pessoa_id", "pessoa_changed_at", "is_change", "line_id", *COLUMNS)
    persons_df = parse_person_records(person_lines_df)
    changes_df = parse_change_records(change_lines_df)
    records_df = persons_df.select(*columns).union(changes_df.select(*columns))
    with scratch_scope(target.spark):
        target.write(
            build_version_history(
                records_df, "pessoa_id", "pessoa_changed_at", COLUMNS, RECORD_ORDER
            )
        )


def load_scores_as_of(
    target: Target, score_lines_df: DataFrame, history_df: DataFrame
) -> None:
    """Create or replace the target with an as-of join of all scores to the person history."""
    scores_df = parse_keyed_records(
        score_lines_df, "score1", "scored_at", "score1", namespace="score1"
    )
    select_exprs = (
        "line_id AS score1_line_id",
        "score1_id",
        "score1_scored_at",
        "score1_score1",
    )
    with scratch_scope(target.spark):
        parsed_df = materialize(scores_df.selectExpr(*select_exprs), "parsed")
        target.write(
            join_as_of(
                parsed_df, history_df, "score1_id", "pessoa_id", "score1_scored_at"
            )
        )

"""Streaming jobs over the credit register.

Each job takes streaming DataFrames and a target, and returns the started query. The output table
is independent of arrival order, micro-batch boundaries and restarts. No job sets a watermark,
because late or duplicate records can arrive after an arbitrary delay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowloom.functions.lists import Chunking
from rowloom.functions.times import epoch_seconds_or_null, utc_date
from rowloom.jobs.payments import append_to_ledger
from rowloom.jobs.persons import (
    COLUMNS,
    RECORD_ORDER,
    parse_change_records,
    merge_records,
    parse_person_records,
)
from rowloom.jobs.refresh import (
    PAIRS_WITH_LINEAGE_SCHEMA,
    add_pairs,
    parse_records_with_lineage,
)
from rowloom.operators.aggregates import aggregate
from rowloom.operators.changes import LatestValues
from rowloom.operators.joins import fetch_matching_rows, salted_join
from rowloom.operators.lookups import replace_ids
from rowloom.operators.records import quality_count_exprs, parse_records
from rowloom.register import KEY, get_export_fields, parse_keyed_records
from rowloom.sources.scratch import materialize, scratch_scope
from rowloom.sources.targets import LoadId, Target
from rowloom.streaming.runner import (
    SMALL_STATE_SETTINGS,
    deduplicate_stream,
    large_state_settings,
    start_stream,
)

INGESTED_PERSONS_SCHEMA = """line_id BIGINT, batch_no INT, pessoa_id BIGINT, pessoa_nome STRING,
    pessoa_doc STRING, pessoa_score BIGINT, pessoa_city STRING"""
QUARANTINE_SCHEMA = """line_id BIGINT, batch_no INT, line_status STRING, key_status STRING,
    line STRING"""

_PERSON_UPSERT_SPEC = LatestValues(
    "pessoa_id",
    COLUMNS,
    {
        "change_count": ("sum", "bigint(is_change)"),
        "last_changed_at": ("max", "pessoa_changed_at"),
    },
)


def ingest_persons(
    lines: DataFrame,
    city_names: DataFrame,
    target: Target,
    quarantine: Target,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append person records enriched with city names, and quarantine lines without a valid key."""
    fields = get_export_fields("pessoa", "nome", "doc", "score", "city")
    records = parse_records(lines, fields, "pessoa", key=KEY)
    records = records.withColumn("line", F.expr("if(key_status = 'ok', NULL, line)"))

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        batch.persist()
        try:
            invalid = batch.filter("key_status != 'ok'")
            valid = batch.filter("key_status = 'ok'")
            quarantine.write(invalid, QUARANTINE_SCHEMA, overwrite=False, load=load_id)
            enriched = replace_ids(valid, {"pessoa_city": city_names})
            target.write(
                enriched, INGESTED_PERSONS_SCHEMA, overwrite=False, load=load_id
            )
        finally:
            batch.unpersist()

    return start_stream(records, target, write_batch, every=every)


def count_line_health(
    lines: DataFrame, target: Target, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per delivery batch with line counts by parse status and key status."""
    records = parse_records(lines, {KEY: "bigint"}, key=KEY)
    counts = aggregate(records, ["batch_no"], *quality_count_exprs())

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        target.upsert(batch, ["batch_no"], load=load_id)

    return start_stream(
        counts,
        target,
        write_batch,
        mode="update",
        settings=SMALL_STATE_SETTINGS,
        every=every,
    )


def join_score_stream(
    score_lines: DataFrame,
    person_lines: DataFrame,
    target: Target,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Join a score stream to a static person export (parsed only once) and append the pairs."""
    persons = materialize(parse_records_with_lineage(person_lines, "pessoa"), "persons")

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        with scratch_scope(target.spark):
            scores = materialize(batch, "scores")
            matched_persons = fetch_matching_rows(
                persons, "pessoa_id", scores, "score1_id"
            )
            pairs = salted_join(matched_persons, scores, "pessoa_id", "score1_id")
            target.write(
                pairs, PAIRS_WITH_LINEAGE_SCHEMA, overwrite=False, load=load_id
            )

    return start_stream(
        parse_records_with_lineage(score_lines, "score1"),
        target,
        write_batch,
        every=every,
    )


def join_both_streams(
    person_lines: DataFrame,
    score_lines: DataFrame,
    target: Target,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append each person-score pair once both sides have arrived, regardless of the delay.

    Records must be retained indefinitely for future matches. A stream-stream join would keep all
    records for a join key in one state partition, so they are buffered in Parquet instead. Each
    micro-batch scans the buffered records but shuffles only those with a new match.
    """
    lines = person_lines.selectExpr("*", "true AS is_person").unionByName(
        score_lines.selectExpr("*", "false AS is_person")
    )

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        batch = batch.selectExpr("*", f"{load_id.number}L AS load_no")
        sides = (
            batch.filter(cond).drop("is_person")
            for cond in ("is_person", "NOT is_person")
        )
        add_pairs(target, *sides, load_id)

    return start_stream(lines, target, write_batch, every=every)


def upsert_person_changes(
    change_lines: DataFrame,
    person_lines: DataFrame,
    target: Target,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a change stream into the current persons table, bootstrapped from a static export."""
    if not target.exists():
        target.write(
            _PERSON_UPSERT_SPEC.of(parse_person_records(person_lines), RECORD_ORDER)
        )

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        merge_records(target, _PERSON_UPSERT_SPEC, batch, load_id)

    return start_stream(
        parse_change_records(change_lines), target, write_batch, every=every
    )


def total_daily_scores(
    score_lines: DataFrame, target: Target, *, every: str | None = None
) -> StreamingQuery:
    """Aggregate deduplicated scores per UTC day and model. Late scores update their event date."""
    scores = (
        parse_keyed_records(score_lines, "score1", "model", "scored_at", "score1")
        .filter(
            f"score1 IS NOT NULL AND {epoch_seconds_or_null('scored_at')} IS NOT NULL"
        )
        .selectExpr(KEY, "model", "scored_at", "score1")
    )
    daily_stats = aggregate(
        deduplicate_stream(scores, scores.columns),
        [f"{utc_date('timestamp_seconds(scored_at)')} AS scored_day", "model"],
        "count(*) AS score_count",
        "sum(score1) AS score_sum",
        "min(score1) AS score_min",
        "max(score1) AS score_max",
    )

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        target.upsert(batch, ["scored_day", "model"], load=load_id)

    settings = large_state_settings(target.spark)
    return start_stream(
        daily_stats, target, write_batch, mode="update", settings=settings, every=every
    )


def nest_payment_stream(
    payments: DataFrame,
    target: Target,
    chunking: Chunking = Chunking(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Store each account's deduplicated payments in nested rows of bounded size.

    Payments are deduplicated against the target table, so the stream is stateless.
    """

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        append_to_ledger(target, batch, chunking, once=True, load=load_id)

    return start_stream(
        payments.filter("account_id IS NOT NULL"), target, write_batch, every=every
    )

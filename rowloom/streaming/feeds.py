"""Entry points that run the streaming jobs on a register's tables.

Each function starts a streaming query, or resumes it if it has already run against the target. The
query stops after processing all available data, unless ``every`` sets a trigger interval at which
to poll for new files.
"""

from pyspark.sql.streaming import StreamingQuery

from rowloom.operators.lookups import load_dictionary
from rowloom.register import CITY_NAME_LOOKUP, Register
from rowloom.sources.targets import Target
from rowloom.streaming import jobs


def persons(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Append incoming person records, routing lines without a key to ``<target>/quarantine``."""
    lines = register.lines("pessoa", streaming=True)
    city_names = load_dictionary(register.lines("city"), CITY_NAME_LOOKUP)
    quarantine = Target(target.spark, f"{target.path}/quarantine")
    return jobs.ingest_persons(lines, city_names, target, quarantine, every=every)


def line_health(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of valid and invalid score lines per export batch."""
    return jobs.count_line_health(
        register.lines("score1", streaming=True), target, every=every
    )


def scores(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Join the score stream to a static snapshot of persons taken at startup."""
    lines = register.lines("score1", streaming=True)
    return jobs.join_score_stream(lines, register.lines("pessoa"), target, every=every)


def pairs(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Run a stream-stream join of persons and scores."""
    streams = (
        register.lines(export, streaming=True) for export in ("pessoa", "score1")
    )
    return jobs.join_both_streams(*streams, target, every=every)


def changes(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming change records into the table of current persons."""
    lines = register.lines("pessoa_changes", streaming=True)
    return jobs.upsert_person_changes(
        lines, register.lines("pessoa"), target, every=every
    )


def daily_scores(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Maintain score aggregates per day and scoring model."""
    return jobs.total_daily_scores(
        register.lines("score1", streaming=True), target, every=every
    )


def payments(
    register: Register, target: Target, every: str | None = None
) -> StreamingQuery:
    """Group incoming payments into nested rows per account."""
    return jobs.nest_payment_stream(register.stream("payments"), target, every=every)

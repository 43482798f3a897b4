"""Query wrappers that run each streaming job on all available data and return its target table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.lists import length_or_zero, total
from rowloom.jobs.persons import COLUMNS
from rowloom.jobs.refresh import with_batch_lag
from rowloom.operators.aggregates import aggregate
from rowloom.operators.joins import join_aggregates
from rowloom.register import Register
from rowloom.sources.targets import scratch_target
from rowloom.streaming import feeds


def _run_stream_and_read(
    feed: Callable, spark: SparkSession, data_dir: str
) -> DataFrame:
    target = scratch_target(spark, feed.__name__)
    feed(Register(spark, data_dir), target).awaitTermination()
    return target.read()


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed person records that have a valid key, enriched with city names."""
    return _run_stream_and_read(feeds.persons, spark, data_dir)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of blank, malformed and invalid-key score lines per delivery batch."""
    return _run_stream_and_read(feeds.line_health, spark, data_dir)


def stream_denormalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person-score pairs from a stream-static join of scores to existing persons."""
    return _run_stream_and_read(feeds.scores, spark, data_dir).drop(
        "pessoa_batch_no", "score1_batch_no"
    )


def stream_join_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person-score pairs from two streams, with each score's lag in delivery batches."""
    return with_batch_lag(_run_stream_and_read(feeds.pairs, spark, data_dir))


def stream_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current persons after upserting possibly late, duplicate or out-of-order changes."""
    persons = _run_stream_and_read(feeds.changes, spark, data_dir)
    return persons.selectExpr("pessoa_id", *COLUMNS, "change_count", "last_changed_at")


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, min and max of deduplicated scores per UTC day and model."""
    return _run_stream_and_read(feeds.daily_scores, spark, data_dir)


def stream_nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and total of each chunk of streamed payments, with its account total."""
    chunks = _run_stream_and_read(feeds.payments, spark, data_dir).selectExpr(
        "account_id",
        "chunk_no",
        f"{length_or_zero('payments.amount_cents')} AS child_count",
        f"coalesce({total('payments.amount_cents')}, 0) AS chunk_cents",
    )
    account_totals = aggregate(
        chunks, ["account_id"], "sum(chunk_cents) AS account_cents"
    )
    return join_aggregates(chunks, "account_id", account_totals)

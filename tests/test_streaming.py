"""Test streaming jobs with shuffled, incremental input and simulated crashes and restarts."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowloom.functions.lists import Chunking
from rowloom.jobs.refresh import with_batch_lag
from rowloom.operators.lookups import load_dictionary
from rowloom.register import CITY_NAME_LOOKUP, Register
from rowloom.sources.targets import Target
from rowloom.sql_checks import get_check_sql
from rowloom.streaming import jobs
from rowloom.streaming.queries import stream_nest_children
from tests.support import CrashingTarget, assert_same_table, to_multiset, run_sql

NUM_PARTS = 3


@pytest.fixture
def static(spark, awkward_register):
    return Register(spark, awkward_register)


@pytest.fixture
def run_with_crashes(spark, awkward_register, tmp_path, target):
    """Stream tables in parts, crashing one batch before its commit and the next after its commit."""

    def write_part(table, part):
        arrow_table = pq.read_table(awkward_register / f"{table}.parquet")
        indices = random.Random(table).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(indices[part::NUM_PARTS]), source_dir / f"{part}.parquet"
        )
        # Give later parts older modification times to simulate files copied from an archive.
        os.utime(source_dir / f"{part}.parquet", (0, 10**9 - part * 10**8))

    def run(job, *tables):
        def process_available(sink):
            job(*map(Register(spark, tmp_path).stream, tables), sink).awaitTermination()

        for part in range(NUM_PARTS):
            for table in tables:
                write_part(table, part)
            if part:
                with pytest.raises(StreamingQueryException, match="Crash"):
                    process_available(CrashingTarget(target, late=part == 2))
            process_available(target)

    return run


@pytest.fixture
def assert_target_equals(awkward_register, target):
    def compare(query_name):
        expected = run_sql(awkward_register, get_check_sql(query_name))
        assert_same_table(target.read().select(expected.column_names), expected)

    return compare


def test_each_record_is_written_exactly_once_to_target_or_quarantine(
    spark, static, tmp_path, target, run_with_crashes, assert_target_equals
):
    city_names = load_dictionary(static.table("city"), CITY_NAME_LOOKUP)
    quarantine = Target(spark, tmp_path / "quarantine")
    run_with_crashes(
        lambda df, sink: jobs.ingest_persons(df, city_names, sink, quarantine), "pessoa"
    )
    assert_target_equals("stream_ingest_records")
    rejected_df = static.table("pessoa").join(target.read(), "line_id", "left_anti")
    assert to_multiset(quarantine.read().select(rejected_df.columns)) == to_multiset(
        rejected_df
    )


def test_line_health_counts_match_reference_sql(run_with_crashes, assert_target_equals):
    run_with_crashes(jobs.count_line_health, "score1")
    assert_target_equals("stream_ingest_health")


def test_stream_static_join_matches_scores_to_persons(
    static, run_with_crashes, assert_target_equals
):
    persons_df = static.table("pessoa")
    run_with_crashes(
        lambda df, sink: jobs.join_score_stream(df, persons_df, sink), "score1"
    )
    assert_target_equals("stream_denormalize_scores")


def test_stream_stream_join_buffers_unmatched_records_across_restarts(
    awkward_register, target, run_with_crashes
):
    run_with_crashes(jobs.join_both_streams, "pessoa", "score1")
    expected = run_sql(awkward_register, get_check_sql("stream_join_exports"))
    assert_same_table(with_batch_lag(target.read()), expected)


def test_daily_aggregates_are_updated_and_ignore_duplicates(
    run_with_crashes, assert_target_equals
):
    run_with_crashes(jobs.total_daily_scores, "score1")
    assert_target_equals("stream_daily_scores")


def test_each_payment_is_nested_exactly_once_into_full_chunks(
    static, target, run_with_crashes
):
    run_with_crashes(
        lambda df, sink: jobs.nest_payment_stream(df, sink, Chunking(10)), "payments"
    )
    chunks_by_account = defaultdict(list)
    rows = (
        target.read().select("account_id", "chunk_no", "payments.payment_id").collect()
    )
    for account, _, ids in sorted(rows):
        chunks_by_account[account].append(ids)
    for chunks in chunks_by_account.values():
        max_sizes = [11] + [10] * (len(chunks) - 1)
        assert (
            list(map(len, chunks[:-1])) == max_sizes[:-1]
            and 0 < len(chunks[-1]) <= max_sizes[-1]
        )
    actual = to_multiset(
        (account, payment_id)
        for account, chunks in chunks_by_account.items()
        for ids in chunks
        for payment_id in ids
    )
    source_df = static.table("payments").select("account_id", "payment_id")
    assert actual == to_multiset(source_df.dropna().distinct())


@pytest.mark.parametrize("register", ["sample_register", "awkward_register"])
def test_chunk_totals_match_deduplicated_payments(spark, request, register):
    register_dir = request.getfixturevalue(register)
    chunks_df = stream_nest_children(spark, str(register_dir)).drop("chunk_cents")
    assert_same_table(
        chunks_df, run_sql(register_dir, get_check_sql("payment_chunk_sizes"))
    )

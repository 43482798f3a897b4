"""Audit joins and merges for dropped rows, fan-out and changes without generating the joined pairs."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.text import normalize_document_number
from rowloom.jobs import persons
from rowloom.operators import keys
from rowloom.operators.aggregates import aggregate
from rowloom.operators.changes import diff_snapshots
from rowloom.register import KEY, Register, parse_keyed_records
from rowloom.session import run_concurrently
from rowloom.sources.scratch import materialize

TOP_KEYS = 100
HOT_SHARE = 0.01


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs the main join silently drops: persons without a score and scores without a person."""
    lines_df = Register(spark, data_dir).lines_of("pessoa", "score1")
    key_stats_df = aggregate(
        parse_keyed_records(lines_df, "pessoa"),
        [KEY],
        "count_if(source_table = 'pessoa') AS persons",
        "count(*) AS record_count",
        "min(line_id) AS first_line_id",
        "max(batch_no) AS last_batch_no",
    )
    return key_stats_df.filter("persons IN (0, record_count)").selectExpr(
        KEY,
        "if(persons > 0, 'pessoa', 'score1') AS source_table",
        f"* EXCEPT ({KEY}, persons)",
    )


def join_fanout_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 IDs with the highest fan-out in the main join, and the join's exact row count."""
    register = Register(spark, data_dir)
    persons_df = register.records("pessoa")
    scores_df = register.records("score1")
    return keys.find_top_fanout_keys(
        persons_df, scores_df, KEY, KEY, TOP_KEYS
    ).selectExpr(
        "key AS id",
        "place",
        "left_count AS pessoa_count",
        "right_count AS score1_count",
        "pair_count",
        "total_pairs",
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person IDs exported more than once, as exact duplicates or conflicting versions."""
    fields = ("nome", "doc", "score")
    records_df = Register(spark, data_dir).records("pessoa", *fields)
    return keys.find_duplicate_keys(
        records_df, KEY, fields, "line_id"
    ).withColumnRenamed(KEY, "pessoa_id")


def doc_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined pairs per ID whose document numbers are unknown, equal, reformatted or different.

    Pair counts are products of row counts at three levels: raw number, normalized number and ID.
    """
    lines_df = Register(spark, data_dir).lines_of("pessoa", "score1")
    raw_doc_counts_df = aggregate(
        parse_keyed_records(lines_df, "pessoa", "doc"),
        [KEY, "doc"],
        "count_if(source_table = 'pessoa') AS persons",
        "count_if(source_table = 'score1') AS scores",
    )
    normalized_doc_counts_df = aggregate(
        raw_doc_counts_df,
        [KEY, f"{normalize_document_number('doc')} AS core"],
        "sum(persons * scores) AS same",
        "sum(persons) AS persons",
        "sum(scores) AS scores",
    )
    pair_counts_df = aggregate(
        normalized_doc_counts_df,
        [KEY],
        "sum(persons) * sum(scores) AS pairs",
        "sum(nvl2(core, persons, 0)) * sum(nvl2(core, scores, 0)) AS known",
        "sum(nvl2(core, persons * scores, 0)) AS alike",
        "sum(nvl2(core, same, 0)) AS same",
    )
    return pair_counts_df.filter("pairs > 0").selectExpr(
        "id AS pessoa_id",
        "pairs - known AS unknown_pairs",
        "same AS same_pairs",
        "alike - same AS reformatted_pairs",
        "known - alike AS different_pairs",
    )


def target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which persons the change records would insert or update, and the affected fields."""
    register = Register(spark, data_dir)
    table = persons.CURRENT_PERSONS
    existing_df, changes_df = run_concurrently(
        spark,
        lambda records_df: materialize(
            table.of(records_df, persons.RECORD_ORDER), "persons"
        ),
        [
            persons.parse_person_records(register.lines("pessoa")),
            persons.parse_change_records(register.lines("pessoa_changes")),
        ],
    )
    # Only persons with a change record can differ.
    existing_df = existing_df.join(changes_df, table.key, "left_semi")
    merged_df = table.combine(existing_df, changes_df)
    column_to_field = dict(zip(persons.COLUMNS, persons.FIELDS))
    before_df = existing_df.withColumnsRenamed(column_to_field)
    after_df = merged_df.withColumnsRenamed(column_to_field)
    return diff_snapshots(before_df, after_df, table.key, persons.FIELDS).selectExpr(
        "* EXCEPT (old, new)", "old.score AS old_score", "new.score AS new_score"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of all payment rows."""
    return keys.find_frequent_keys(
        Register(spark, data_dir).table("payments"), "account_id", HOT_SHARE
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row and key counts of the payments-notices join without running it."""
    register = Register(spark, data_dir)
    payments_df = register.table("payments")
    notices_df = register.table("notices")
    join_size_df = keys.compute_join_size(
        payments_df, notices_df, "account_id", "account_id"
    )
    return join_size_df.toDF(
        "left_rows", "right_rows", "pair_estimate", "shared_key_estimate"
    )

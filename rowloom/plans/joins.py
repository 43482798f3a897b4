"""Join and cogroup queries over the register's tables."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.lists import (
    join_as_string,
    collect_in_order,
    length_or_zero,
    total,
)
from rowloom.functions.times import epoch_seconds_or_null
from rowloom.operators import joins
from rowloom.operators.aggregates import aggregate
from rowloom.operators.changes import get_latest_per_key
from rowloom.operators.columns import with_namespace
from rowloom.operators.nesting import ChildTable, cogroup
from rowloom.operators.records import parse_records
from rowloom.register import KEY, Register, get_export_fields
from rowloom.session import run_concurrently
from rowloom.sources.scratch import materialize
from rowloom.sources.targets import scratch_target


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to notices on account ID, salting hot keys to spread them across tasks."""
    register = Register(spark, data_dir)
    payments_df = register.table("payments").selectExpr(
        "payment_id", "account_id", "amount_cents"
    )
    notices_df = register.table("notices").selectExpr("notice_id", "account_id", "kind")
    return joins.salted_join(
        with_namespace(payments_df, "payments"),
        with_namespace(notices_df, "notices"),
        "payments_account_id",
        "notices_account_id",
    )


def rekey_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each refinancing account to the account it replaced."""
    accounts_df = Register(spark, data_dir).table("accounts")
    accounts_df = accounts_df.selectExpr(
        "account_id", "previous_id", "person_id", "principal_cents"
    )
    successors_df = joins.filter_valid_keys(
        with_namespace(accounts_df, "acct"), "acct_previous_id"
    )
    predecessors_df = with_namespace(accounts_df.drop("previous_id"), "prior")
    return joins.inner_join(
        successors_df, predecessors_df, "acct_previous_id", "prior_account_id"
    )


def merge_right_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each change independently to every person record with its ID, one row per pair."""
    register = Register(spark, data_dir)
    fields = get_export_fields("pessoa", "nome", "doc", "score", "city", "occupation")
    fields |= get_export_fields("pessoa_changes", "changed_at")
    columns = [f"pessoa_{field}" for field in fields]

    line_id_cols = {"pessoa": "left_line_id", "pessoa_changes": "right_line_id"}

    def load_join_side(export_name: str) -> DataFrame:
        records_df = parse_records(register.lines(export_name), fields, "pessoa")
        return materialize(
            records_df.selectExpr(f"line_id AS {line_id_cols[export_name]}", *columns),
            export_name,
        )

    merged_df = joins.salted_join(
        *run_concurrently(spark, load_join_side, line_id_cols), "pessoa_id", "pessoa_id"
    )
    return merged_df.selectExpr("left_line_id", "right_line_id", *columns)


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup payments and notices by account, write the groups, and summarize each one."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "groups")
    child_tables = [
        ChildTable(
            "payments", register.table("payments"), "account_id", ["payment_id"]
        ),
        ChildTable("notices", register.table("notices"), "account_id", ["notice_id"]),
    ]
    target.write(cogroup("account_id", child_tables))
    chunk_stats_df = target.read().selectExpr(
        "account_id",
        "chunk_no",
        f"{length_or_zero('payments.payment_id')} AS payment_count",
        f"{length_or_zero('notices.notice_id')} AS notice_count",
        f"{total('payments.amount_cents')} AS cents",
        "array_max(payments.payment_id) AS last_payment_id",
        f"{join_as_string('notices.notice_id')} AS ids",
    )
    return aggregate(
        chunk_stats_df,
        ["account_id"],
        "sum(payment_count) AS left_count",
        "sum(notice_count) AS right_count",
        "sum(cents) AS left_cents",
        "max(last_payment_id) AS last_payment_id",
        f"{join_as_string(collect_in_order('ids', 'chunk_no', 'ids IS NOT NULL'))} AS notice_ids",
    )


def latest_score_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, with their latest exported record and latest external score."""
    register = Register(spark, data_dir)
    records_df = register.records("pessoa", "nome", "score")
    persons_df = get_latest_per_key(
        records_df, KEY, ["line_id"], ["nome", "score"]
    ).drop("record_count")
    scores_df = (
        register.records("score1", "score1", "model", "scored_at")
        .filter("score1 IS NOT NULL")
        .selectExpr("*", f"{epoch_seconds_or_null('scored_at')} AS seconds")
    )
    latest_scores_df = get_latest_per_key(
        scores_df, KEY, ["seconds", "line_id"], ["score1", "model", "seconds"]
    )
    return persons_df.join(latest_scores_df, KEY, "left").selectExpr(
        "id AS pessoa_id",
        "nome AS pessoa_nome",
        "score AS pessoa_score",
        "score1 AS score1_score1",
        "model AS score1_model",
        "timestamp_seconds(seconds) AS score1_scored_at",
        "coalesce(record_count, 0) AS score_count",
    )

"""Queries that build, chunk and append to nested arrays of child records.

Each query returns flat columns, with either one row per child or a summary of each array.
"""

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.lists import (
    Chunking,
    join_as_string,
    length_or_null,
    length_or_zero,
    total,
)
from rowloom.functions.times import utc_month_start_micros
from rowloom.jobs.payments import append_to_ledger
from rowloom.operators.conform import conform_to_schema
from rowloom.operators.nesting import ChildTable, nest, nest_unchunked
from rowloom.operators.splitting import flatten, reassemble_chunks, split_lists
from rowloom.register import Register
from rowloom.sources.targets import scratch_target


def _read_dossiers(spark: SparkSession, data_dir: str, *array_cols: str) -> DataFrame:
    return (
        Register(spark, data_dir)
        .table("dossiers")
        .selectExpr("dossier_id", "person_id", *array_cols)
    )


def _write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    target = scratch_target(df.sparkSession, label)
    target.write(df)
    return target.read()


def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inquiry, with its position in the dossier."""
    inquiries_df = flatten(_read_dossiers(spark, data_dir, "inquiries"), "inquiries")
    return inquiries_df.selectExpr("dossier_id", "pos", "* EXCEPT (dossier_id, pos)")


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each account's notices in a single array, ordered by send time."""
    register = Register(spark, data_dir)
    accounts_df = register.table("accounts").selectExpr("account_id", "product")
    notices_df = register.table("notices").drop("body")
    child_table = ChildTable(
        "notices", notices_df, "account_id", ["sent_at", "notice_id"]
    )
    return _write_and_read_back(
        nest_unchunked(accounts_df, "account_id", child_table), "accounts"
    ).selectExpr(
        "account_id",
        "product",
        f"{length_or_zero('notices.notice_id')} AS notice_count",
        f"{join_as_string('notices.notice_id')} AS notice_ids",
        "element_at(notices.kind, -1) AS last_kind",
    )


def project_child_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project inquiries onto a child schema that drops one field and adds one the source lacks."""
    schema = """dossier_id BIGINT,
        inquiries ARRAY<STRUCT<amount_cents: BIGINT, channel: STRING, reason: STRING>>"""
    dossiers_df = conform_to_schema(
        _read_dossiers(spark, data_dir, "inquiries"), schema
    )
    return flatten(dossiers_df, "inquiries", keep_childless=True)


def split_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dossiers with long inquiry arrays into multiple rows."""
    return split_lists(_read_dossiers(spark, data_dir, "inquiries")).selectExpr(
        "dossier_id",
        "chunk_no",
        "person_id",
        f"{length_or_zero('inquiries')} AS child_count",
        f"{join_as_string('inquiries.amount_cents')} AS amounts",
    )


def split_nested_lockstep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each dossier's inquiry and debt arrays at the same offsets."""
    return split_lists(
        _read_dossiers(spark, data_dir, "inquiries", "debts")
    ).selectExpr(
        "dossier_id",
        "chunk_no",
        "person_id",
        f"{length_or_null('inquiries')} AS inquiry_count",
        f"{length_or_null('debts')} AS debt_count",
        f"{join_as_string('inquiries.amount_cents')} AS inquiry_amounts",
        f"{join_as_string('debts.code')} AS debt_codes",
    )


def reassemble_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble a stored table of chunked arrays into one row per dossier."""
    chunks_df = _write_and_read_back(
        split_lists(_read_dossiers(spark, data_dir, "inquiries", "debts")), "dossiers"
    )
    projected_df = chunks_df.selectExpr(
        "* EXCEPT (inquiries, debts)",
        "inquiries.amount_cents AS amounts",
        "debts.code AS codes",
    )
    return reassemble_chunks(
        projected_df, "dossier_id", ["amounts", "codes"]
    ).selectExpr(
        "* EXCEPT (amounts, codes)",
        f"{length_or_zero('amounts')} AS inquiry_count",
        f"{length_or_zero('codes')} AS debt_count",
        f"{join_as_string('amounts')} AS inquiry_amounts",
        f"{join_as_string('codes')} AS debt_codes",
    )


def nest_two_lists_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest payments and notices under accounts, with at most 1000 of each per row."""
    register = Register(spark, data_dir)
    accounts_df = register.table("accounts").selectExpr("account_id", "person_id")
    child_tables = [
        ChildTable(
            "payments", register.table("payments"), "account_id", ["payment_id"]
        ),
        ChildTable("notices", register.table("notices"), "account_id", ["notice_id"]),
    ]
    nested_df = nest(accounts_df, "account_id", child_tables, Chunking(strict=True))
    return _write_and_read_back(nested_df, "accounts").selectExpr(
        "account_id",
        "chunk_no",
        "person_id",
        f"{length_or_null('payments.payment_id')} AS payment_count",
        "element_at(payments.payment_id, 1) AS first_payment_id",
        "element_at(payments.payment_id, -1) AS last_payment_id",
        f"{total('payments.amount_cents')} AS paid_cents",
        f"{length_or_null('notices.notice_id')} AS notice_count",
    )


def nest_two_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest notices under accounts and accounts under lenders, chunking only the accounts array."""
    register = Register(spark, data_dir)
    notices_df = register.table("notices").drop("body")
    accounts_df = nest_unchunked(
        register.table("accounts").selectExpr("account_id", "lender_id", "product"),
        "account_id",
        ChildTable("notices", notices_df, "account_id", ["notice_id"]),
    )
    lenders_df = nest(
        register.table("lenders").selectExpr("lender_id", "name AS lender_name"),
        "lender_id",
        [ChildTable("accounts", accounts_df, "lender_id", ["account_id"])],
    )
    return flatten(
        _write_and_read_back(lenders_df, "lenders"), "accounts", keep_childless=True
    ).selectExpr(
        "lender_id",
        "chunk_no",
        "pos",
        "lender_name",
        "account_id",
        f"{join_as_string('notices.notice_id')} AS notice_ids",
    )


def append_nested_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest month's payments to the nested ledger and report each chunk's outcome."""
    payments_df = Register(spark, data_dir).table("payments")
    target = scratch_target(spark, "ledger")
    month_start_micros = payments_df.selectExpr(
        utc_month_start_micros("max(booked_at)")
    ).first()[0]
    month_start_expr = f"timestamp_micros({month_start_micros or 0})"
    append_to_ledger(target, payments_df.filter(f"booked_at < {month_start_expr}"))
    append_to_ledger(target, payments_df.filter(f"booked_at >= {month_start_expr}"))
    return target.read().selectExpr(
        "account_id",
        "chunk_no",
        f"{length_or_zero('payments.payment_id')} AS child_count",
        "element_at(payments.payment_id, 1) AS first_payment_id",
        "element_at(payments.payment_id, -1) AS last_payment_id",
        f"""CASE WHEN array_max(payments.booked_at) < {month_start_expr} THEN 'kept'
                 WHEN array_min(payments.booked_at) >= {month_start_expr} THEN 'added'
                 ELSE 'extended' END AS outcome""",
    )

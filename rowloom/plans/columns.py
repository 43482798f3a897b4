"""Column transformations on namespaced register tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.operators.columns import (
    unpivot_entries,
    set_column,
    remove_columns,
    replace_non_null,
    with_namespace,
)
from rowloom.operators.conform import conform_to_schema
from rowloom.operators.splitting import flatten, project_and_split
from rowloom.register import Register


def namespace_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix every account column with ``acct`` to avoid name collisions in joins."""
    return with_namespace(Register(spark, data_dir).table("accounts"), "acct")


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each account's monthly instalment and default a null servicer to the lender."""
    accounts_df = namespace_columns(spark, data_dir)
    instalment_expr = (
        "if(acct_term_months > 0, acct_principal_cents DIV acct_term_months, NULL)"
    )
    accounts_df = set_column(
        accounts_df, "acct", "instalment_cents", F.expr(instalment_expr)
    )
    servicer_expr = F.coalesce("acct_servicer_id", "acct_lender_id")
    return set_column(accounts_df, "acct", "servicer_id", servicer_expr).selectExpr(
        "acct_account_id",
        "acct_lender_id",
        "acct_servicer_id",
        "acct_principal_cents",
        "acct_term_months",
        "acct_instalment_cents",
    )


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the memo and booking time from payments. Unknown and unprefixed names are ignored."""
    payments_df = with_namespace(Register(spark, data_dir).table("payments"), "pay")
    return remove_columns(
        payments_df, "pay_memo", "pay_booked_at", "pay_fee", "channel"
    )


def select_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select account columns by full name, filling the two missing columns with typed nulls."""
    schema = """acct_account_id BIGINT, acct_product STRING, acct_opened_at TIMESTAMP,
        acct_closed_at TIMESTAMP, person_id BIGINT, acct_defaulted BOOLEAN"""
    return conform_to_schema(namespace_columns(spark, data_dir), schema)


def replace_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact non-null body and phone values in notices."""
    notices_df = with_namespace(Register(spark, data_dir).table("notices"), "note")
    for column in ("note_body", "note_phone"):
        notices_df = replace_non_null(notices_df, column, F.lit("[withheld]"))
    return notices_df


def record_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot accounts to long format, with one row per non-null value."""
    entries_df = unpivot_entries(namespace_columns(spark, data_dir), "acct_account_id")
    return entries_df.withColumnRenamed("acct_account_id", "account_id")


def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project dossiers onto a nested schema, chunk their debts, and flatten to one row per debt."""
    schema = """dossier_id BIGINT, closed_at TIMESTAMP,
        debts ARRAY<STRUCT<code: STRING, creditor: STRING>>"""
    chunks_df = project_and_split(Register(spark, data_dir).table("dossiers"), schema)
    return flatten(chunks_df, "debts", keep_childless=True)

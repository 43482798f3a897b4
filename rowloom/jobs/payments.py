"""Batch jobs for payments, the largest and most skewed table in the register."""

from pyspark.sql import DataFrame

from rowloom.functions.lists import Chunking
from rowloom.operators.columns import with_namespace
from rowloom.operators.joins import salted_join, filter_by_keys
from rowloom.operators.lookups import replace_ids
from rowloom.operators.nesting import ChildTable, cogroup, extend_chunks
from rowloom.register import parse_keyed_records
from rowloom.sources.scratch import materialize, scratch_scope
from rowloom.sources.targets import LoadId, Target

WIDE_PAYMENTS_SCHEMA = """payments_payment_id BIGINT, payments_paid_at TIMESTAMP,
    payments_amount_cents BIGINT, accounts_account_id BIGINT, accounts_product STRING,
    accounts_lender STRING, pessoa_id BIGINT, pessoa_nome STRING, pessoa_score BIGINT"""


def denormalize_payments(
    target: Target,
    payments_df: DataFrame,
    accounts_df: DataFrame,
    lender_names_df: DataFrame,
    person_lines_df: DataFrame,
) -> None:
    """Overwrite the target with payments joined to their account, lender and account holder.

    Accounts are enriched first so that the payments table is joined only once.
    """
    accounts_df = with_namespace(
        accounts_df.withColumnRenamed("lender_id", "lender"), "accounts"
    )
    accounts_with_lender_df = replace_ids(
        accounts_df, {"accounts_lender": lender_names_df}
    )
    persons_df = parse_keyed_records(
        person_lines_df, "pessoa", "nome", "score", namespace="pessoa"
    )
    payments_df = payments_df.select(
        "payment_id", "account_id", "paid_at", "amount_cents"
    )
    payments_df = with_namespace(payments_df, "payments")
    with scratch_scope(target.spark):
        persons_df = materialize(
            persons_df.select("pessoa_id", "pessoa_nome", "pessoa_score"), "persons"
        )
        enriched_accounts_df = salted_join(
            accounts_with_lender_df, persons_df, "accounts_person_id", "pessoa_id"
        ).select(
            "accounts_account_id",
            "accounts_product",
            "accounts_lender",
            *persons_df.columns,
        )
        enriched_accounts_df = materialize(enriched_accounts_df, "held-accounts")
        wide_df = salted_join(
            payments_df,
            enriched_accounts_df,
            "payments_account_id",
            "accounts_account_id",
        )
        target.write(wide_df, WIDE_PAYMENTS_SCHEMA)


def _read_affected_chunks(
    target: Target, payments_df: DataFrame, chunking: Chunking
) -> DataFrame:
    """Read the affected accounts' chunks in one scan, keeping only payment IDs for full chunks."""
    chunks_df = target.read(
        only=materialize(payments_df.select("account_id").distinct(), "accounts")
    )
    capacity_expr = (
        f"{chunking.start_of('(chunk_no + 1)')} - ({chunking.start_of('chunk_no')})"
    )
    partial_chunk_expr = (
        f"if(size(payments) < {capacity_expr}, payments, NULL) AS payments"
    )
    projected_df = chunks_df.selectExpr(
        "account_id", "chunk_no", "payments.payment_id AS ids", partial_chunk_expr
    )
    return materialize(projected_df, "chunks")


def _filter_new_payments(payments_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    existing_ids_df = chunks_df.selectExpr("explode(ids) AS payment_id")
    duplicate_ids_df = filter_by_keys(existing_ids_df, payments_df.select("payment_id"))
    new_payments_df = payments_df.join(
        duplicate_ids_df, "payment_id", "left_anti"
    ).select(payments_df.columns)
    return materialize(new_payments_df, "unseen-payments")


def append_to_ledger(
    target: Target,
    payments_df: DataFrame,
    chunking: Chunking = Chunking(),
    *,
    once: bool = False,
    load: LoadId | None = None,
) -> None:
    """Append payments, in booking order, to each account's array in a nested table.

    With ``once``, payments are deduplicated by ``payment_id``. A redelivered payment is an exact
    duplicate, so only its own account needs to be checked.

    Creates the table if needed. Only new or extended chunks are written, and a failed run leaves
    the table unchanged. Passing a ``load`` ID makes the run idempotent.
    """

    def build_child_table(df: DataFrame) -> ChildTable:
        return ChildTable("payments", df, "account_id", ["booked_at", "payment_id"])

    with scratch_scope(target.spark):
        if once:
            payments_df = materialize(
                payments_df.dropDuplicates(["payment_id"]), "payments"
            )
        if target.exists():
            existing_chunks_df = _read_affected_chunks(target, payments_df, chunking)
            new_payments_df = (
                _filter_new_payments(payments_df, existing_chunks_df)
                if once
                else payments_df
            )
            chunks_df = extend_chunks(
                existing_chunks_df, build_child_table(new_payments_df), chunking
            )
        else:
            chunks_df = cogroup(
                "account_id", [build_child_table(payments_df)], chunking
            )
        target.upsert(chunks_df, ["account_id", "chunk_no"], load=load)

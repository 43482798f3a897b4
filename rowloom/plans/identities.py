"""Entity resolution queries that link related records an ID join would miss."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.operators.changes import get_latest_per_key
from rowloom.operators.graphs import find_chain_roots
from rowloom.operators.joins import filter_valid_keys
from rowloom.operators.matching import group_by_document, find_duplicate_groups
from rowloom.operators.records import parse_records
from rowloom.register import KEY, Register, get_export_fields, parse_keyed_records
from rowloom.sources.scratch import materialize


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ID to a connected component of IDs linked by shared document numbers."""
    lines_df = Register(spark, data_dir).lines_of("pessoa", "score1")
    return group_by_document(parse_keyed_records(lines_df, "pessoa", "doc"))


def resolve_account_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to the root account of its refinancing chain."""
    accounts_df = Register(spark, data_dir).table("accounts")
    return find_chain_roots(
        accounts_df, "account_id", "previous_id", "opened_at"
    ).selectExpr(
        "account_id",
        "root.account_id AS root_id",
        "depth",
        "chain_end",
        "root.opened_at AS root_opened_at",
    )


def match_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons registered under multiple IDs by fuzzy matching names and document numbers.

    Return one row per matched ID, with its latest name and document number. ``canonical_id`` is
    the person's smallest ID and serves as the key for consolidating their scores.
    """
    # Accept any scalar: document numbers exported as numeric values are still useful for matching.
    fields = get_export_fields("pessoa", "nome") | {"doc": "variant"}
    parsed_df = filter_valid_keys(
        parse_records(Register(spark, data_dir).lines("pessoa"), fields), KEY
    )
    projected_df = parsed_df.selectExpr("line_id", KEY, "nome", "string(doc) AS doc")
    records_df = materialize(projected_df, "persons")
    groups_df = find_duplicate_groups(records_df.withColumnRenamed("nome", "name"))
    latest_df = get_latest_per_key(records_df, KEY, ["line_id"], ["nome", "doc"])
    return groups_df.join(latest_df, KEY).selectExpr(
        "id AS pessoa_id",
        "group_id AS canonical_id",
        "group_size AS id_count",
        "nome AS pessoa_nome",
        "doc AS pessoa_doc",
    )

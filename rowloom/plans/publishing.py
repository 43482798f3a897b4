"""Target schemas and queries covering schema enforcement and write modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StructType

from rowloom.jobs.validate import load_validated
from rowloom.operators.conform import validate_rows, flatten_conformed, describe_columns
from rowloom.operators.records import parse_records
from rowloom.register import Register
from rowloom.sources.exports import read_lines, write_export
from rowloom.sources.scratch import scratch_path
from rowloom.sources.targets import Target, scratch_target

TYPED_APPLICATIONS_SCHEMA = """application_id BIGINT, person BIGINT NOT NULL, amount DOUBLE,
    approved BOOLEAN, submitted TIMESTAMP NOT NULL, purpose STRING"""
REQUIRED_PAYMENTS_SCHEMA = """payment_id BIGINT NOT NULL, account_id BIGINT NOT NULL,
    paid_at TIMESTAMP NOT NULL, booked_at TIMESTAMP, amount_cents BIGINT NOT NULL, channel STRING,
    memo STRING"""
COMMENTED_ACCOUNTS_SCHEMA = """account_id BIGINT NOT NULL COMMENT 'Account key',
    person_id BIGINT COMMENT 'Holder, if known', product STRING,
    opened_at TIMESTAMP COMMENT 'Opening time (UTC)', rate DOUBLE COMMENT 'Yearly interest',
    defaulted BOOLEAN"""

_HOME_SCHEMA = StructType().add("street", "string").add("since", "timestamp")
_DEBT_SCHEMA = (
    StructType()
    .add("code", "string", nullable=False)
    .add("amount", "double")
    .add("settled", "boolean")
)
TYPED_DOSSIERS_SCHEMA = (
    StructType()
    .add("dossier_id", "long", nullable=False)
    .add("home", _HOME_SCHEMA)
    .add("past_scores", ArrayType(LongType(), containsNull=False))
    .add("debts", ArrayType(_DEBT_SCHEMA))
)


def _run_validated_load(df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Run a validated load and read back the accepted and rejected rows."""
    target, quarantine = (
        scratch_target(df.sparkSession, label) for label in ("accepted", "rejected")
    )
    load_validated(df, schema, target, quarantine)
    return target.read(), quarantine.read()


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the applications' string columns and list the columns that failed to cast."""
    validated_df = validate_rows(
        Register(spark, data_dir).table("applications"), TYPED_APPLICATIONS_SCHEMA
    )
    return validated_df.drop("reasons", "missing_columns", "given")


def conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the typed dossiers, with whether it was present and cast successfully."""
    dossiers_df = Register(spark, data_dir).table("dossiers")
    return flatten_conformed(dossiers_df, TYPED_DOSSIERS_SCHEMA, ["dossier_id"])


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's destination (target or quarantine) and any rejection reasons."""
    accepted_df, rejected_df = _run_validated_load(
        Register(spark, data_dir).table("applications"), TYPED_APPLICATIONS_SCHEMA
    )
    loaded_df = accepted_df.selectExpr("*", "'target' AS destination")
    quarantined_df = rejected_df.selectExpr(
        "application_id", "'quarantine' AS destination", "reasons"
    )
    return quarantined_df.unionByName(loaded_df, allowMissingColumns=True)


def enforce_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each payment passed validation and which required columns it is missing."""
    columns = ("payment_id", "account_id", "paid_at", "amount_cents", "channel")
    accepted_df, rejected_df = _run_validated_load(
        Register(spark, data_dir).table("payments"), REQUIRED_PAYMENTS_SCHEMA
    )
    return rejected_df.selectExpr(
        *columns, "false AS accepted", "missing_columns"
    ).union(accepted_df.selectExpr(*columns, "true", "NULL"))


def column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary of the published accounts after compacting and reopening the target."""
    target = scratch_target(spark, "accounts")
    target.write(Register(spark, data_dir).table("accounts"), COMMENTED_ACCOUNTS_SCHEMA)
    target.compact()
    reopened_target = Target(spark, target.path)
    return describe_columns(reopened_target.read(), reopened_target.schema())


def write_create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a target by writing an empty DataFrame, then load accounts into it."""
    schema = "account_id BIGINT, person_id BIGINT, product STRING, closed_at TIMESTAMP"
    accounts_df = Register(spark, data_dir).table("accounts")
    target = scratch_target(spark, "accounts")
    target.write(accounts_df.filter("false"), schema)
    target.write(accounts_df, schema)
    return target.read()


def write_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a notices table, then overwrite both its data and its schema."""
    notices_df = Register(spark, data_dir).table("notices")
    target = scratch_target(spark, "notices")
    target.write(notices_df, "notice_id BIGINT, account_id BIGINT, body STRING")
    with_account_df = notices_df.filter("account_id IS NOT NULL")
    target.write(
        with_account_df,
        "notice_id BIGINT, account_id BIGINT, sent_at TIMESTAMP, kind STRING",
    )
    target.clean_up()
    return target.read()


def reclaim_target_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments twice, deduplicate and vacuum the target, then read all remaining data files."""
    payments_df = Register(spark, data_dir).table("payments")
    target = scratch_target(spark, "paid")
    target.write(payments_df)
    target.write(payments_df, overwrite=False)
    target.write(target.read().distinct())
    target.clean_up()
    return spark.read.schema(target.schema()).parquet(
        target.path, recursiveFileLookup=True
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export notices as JSON Lines and read them back, adding each line's field count."""
    export_dir = scratch_path(spark, "exports")
    write_export(Register(spark, data_dir).table("notices"), export_dir, "notices")
    fields = dict.fromkeys(["notice_id", "account_id"], "bigint")
    fields |= dict.fromkeys(["sent_at", "kind", "body"], "string")
    return parse_records(read_lines(spark, export_dir, "notices"), fields).selectExpr(
        "notice_id",
        "account_id",
        "timestamp(sent_at) AS sent_at",
        "kind",
        "body",
        "bigint(size(json_object_keys(line))) AS field_count",
    )

"""Query wrappers for the batch jobs. Each writes to a scratch target and reads the result back."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowloom.jobs import denormalize, persons
from rowloom.jobs.payments import denormalize_payments
from rowloom.jobs.refresh import refresh_pairs
from rowloom.operators.splitting import flatten
from rowloom.register import Register
from rowloom.session import run_concurrently
from rowloom.sources.scratch import scratch_path
from rowloom.sources.targets import scratch_target


def denormalize_person_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, joining each person record to every external score with the same ID."""
    input_dir = Register(spark, data_dir).lay_out("pessoa", "score1")
    target = scratch_target(spark, "person-scores")
    denormalize.person_scores(spark, input_dir, target)
    return target.read()


def denormalize_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join persons to scores, replacing city and occupation IDs with their labels."""
    input_dir = Register(spark, data_dir).lay_out(
        "pessoa", "score1", "city", "occupation"
    )
    target = scratch_target(spark, "labelled-scores")
    denormalize.labelled_scores(spark, input_dir, target)
    return target.read()


def denormalize_chained_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the person-score pairs to the records for each person's city."""
    input_dir = Register(spark, data_dir).lay_out("pessoa", "score1", "city")
    target = scratch_target(spark, "city-scores")
    denormalize.city_scores(spark, input_dir, target)
    return target.read()


def denormalize_nested_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write persons with nested, chunked scores, then flatten to one row per stored score."""
    input_dir = Register(spark, data_dir).lay_out("pessoa", "score1")
    target = scratch_target(spark, "nested-scores")
    denormalize.nested_scores(spark, input_dir, target)
    return flatten(target.read(), "scores", keep_childless=True)


def write_no_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in append mode, first on the older batches, then on the latest scores."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "person-scores")
    older_filter = f"batch_no < {register.newest_delivery('pessoa', 'score1')}"
    run_filters = [
        {"pessoa": older_filter, "score1": older_filter},
        {"pessoa": "true", "score1": f"NOT {older_filter}"},
    ]
    for input_dir in run_concurrently(
        spark, lambda filters: register.lay_out(**filters), run_filters
    ):
        denormalize.person_scores(spark, input_dir, target, overwrite=False)
    return target.read()


def publish_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of a named table after the main job creates, appends to and overwrites it."""
    register = Register(spark, data_dir)
    warehouse_dir = scratch_path(spark, "warehouse")
    table_name = f"person_scores_{uuid4().hex}"
    older_filter = f"batch_no < {register.newest_delivery('score1')}"
    older_dir, latest_dir = run_concurrently(
        spark,
        lambda predicate: register.lay_out("pessoa", score1=predicate),
        [older_filter, f"NOT {older_filter}"],
    )

    def publish_and_read(stage: str, input_dir: str, overwrite: bool) -> DataFrame:
        denormalize.publish_person_scores(
            spark, input_dir, table_name, overwrite, warehouse=warehouse_dir
        )
        return spark.table(table_name).selectExpr(f"'{stage}' AS stage", "*")

    try:
        created_df = publish_and_read("created", older_dir, True)
        appended_df = publish_and_read("appended", latest_dir, False)
        return created_df.union(appended_df).union(
            publish_and_read("replaced", latest_dir, True)
        )
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {table_name}")


def incremental_join_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the older batches, then refresh with the latest batch and flag its rows as ``is_new``."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "pairs")
    latest_batch_no = register.newest_delivery("pessoa", "score1")
    person_lines_df = register.lines("pessoa")
    score_lines_df = register.lines("score1")
    for batch_no in (latest_batch_no - 1, latest_batch_no):
        refresh_pairs(target, person_lines_df, score_lines_df, batch_no)
    return target.read().selectExpr(
        "* EXCEPT (pessoa_batch_no, score1_batch_no)",
        f"{latest_batch_no} IN (pessoa_batch_no, score1_batch_no) AS is_new",
    )


def upsert_person_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all change records into the stored table and return one row per person."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "persons")
    persons.load_persons(target, register.lines("pessoa"))
    persons.merge_changes(target, register.lines("pessoa_changes"))
    return target.read().selectExpr("pessoa_id", *persons.COLUMNS, "inserted")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each person with its validity period (SCD Type 2)."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "person-history")
    persons.load_history(
        target, register.lines("pessoa"), register.lines("pessoa_changes")
    )
    return target.read()


def denormalize_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to its person as of the scoring time, avoiding leakage from later changes."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "scores-as-of")
    persons.load_scores_as_of(
        target, register.lines("score1"), person_history(spark, data_dir)
    )
    return target.read()


def payments_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its account, lender name and account holder's record."""
    register = Register(spark, data_dir)
    target = scratch_target(spark, "wide-payments")
    payments_df = register.table("payments")
    accounts_df = register.table("accounts")
    denormalize_payments(
        target,
        payments_df,
        accounts_df,
        register.lender_names(),
        register.lines("pessoa"),
    )
    return target.read()

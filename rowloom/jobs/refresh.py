"""Incrementally refresh the person-score table as batches of both exports arrive."""

from pyspark.sql import DataFrame

from rowloom.operators.columns import with_namespace
from rowloom.operators.joins import incremental_join
from rowloom.register import parse_keyed_records
from rowloom.session import run_concurrently
from rowloom.sources.scratch import scratch_scope
from rowloom.sources.targets import LoadId, Target

PAIRS_WITH_LINEAGE_SCHEMA = """pessoa_line_id BIGINT, score1_line_id BIGINT, pessoa_id BIGINT,
    pessoa_nome STRING, pessoa_doc STRING, pessoa_score BIGINT, score1_score1 BIGINT,
    pessoa_batch_no INT, score1_batch_no INT"""

_PAIR_FIELDS = {"pessoa": ("nome", "doc", "score"), "score1": ("score1",)}


def parse_records_with_lineage(lines_df: DataFrame, export: str) -> DataFrame:
    """Parse one side of the person-score join, keeping each record's source line and batch."""
    return with_namespace(
        parse_keyed_records(lines_df, export, *_PAIR_FIELDS[export]), export
    )


def with_batch_lag(pairs_df: DataFrame) -> DataFrame:
    """Replace both batch numbers with how many batches the person lagged the score, at least 0."""
    return pairs_df.selectExpr(
        "* EXCEPT (pessoa_batch_no, score1_batch_no)",
        "greatest(bigint(pessoa_batch_no) - score1_batch_no, 0) AS batches_waited",
    )


def _after_load_predicate(load_no: int | None, column: str) -> str:
    return "true" if load_no is None else f"{column} > {load_no}"


def _ingest_and_split_records(
    target: Target,
    export: str,
    lines_df: DataFrame,
    load: LoadId,
    last_joined: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest new lines and return the records up to load ``last_joined`` and those after it."""
    history = Target(target.spark, f"{target.path}/records/{export}")
    last_ingested = history.last_load(load.writer)
    new_lines_df = lines_df.filter(
        f"{_after_load_predicate(last_ingested, 'load_no')} AND load_no <= {load.number}"
    )
    appended_df = history.write(
        parse_records_with_lineage(new_lines_df, export), overwrite=False, load=load
    )
    records_df = history.read().filter(f"{export}_load_no <= {load.number}")
    is_new = _after_load_predicate(last_joined, f"{export}_load_no")
    # Unless a previous run was interrupted, the new records are the files just written. Spark
    # knows their size, so it can broadcast them if they are small enough.
    return records_df.filter(f"NOT {is_new}"), (
        appended_df if last_ingested == last_joined else records_df.filter(is_new)
    )


def add_pairs(
    target: Target, persons_df: DataFrame, scores_df: DataFrame, load: LoadId
) -> None:
    """Append the new pairs produced by lines with a ``load_no`` up to ``load.number``.

    Each line is parsed once and stored in a narrow history table under the target, so later loads
    can join against it. Existing pairs are neither read nor rewritten. Loads are idempotent:
    rerunning a completed or interrupted load adds no duplicates.
    """
    last_joined = target.last_load(load.writer)
    if last_joined is not None and load.number <= last_joined:
        return
    sides = {"pessoa": persons_df, "score1": scores_df}.items()
    left, right = run_concurrently(
        target.spark,
        lambda side: _ingest_and_split_records(target, *side, load, last_joined),
        sides,
    )
    with scratch_scope(target.spark):
        pairs_df = incremental_join(left, right, "pessoa_id", "score1_id")
        target.write(pairs_df, PAIRS_WITH_LINEAGE_SCHEMA, overwrite=False, load=load)


def refresh_pairs(
    target: Target, persons_df: DataFrame, scores_df: DataFrame, batch_no: int
) -> None:
    """Refresh pairs through ``batch_no``. Inputs only need the batches since the last refresh."""
    input_dfs = (
        df.selectExpr("*", "batch_no AS load_no") for df in (persons_df, scores_df)
    )
    add_pairs(target, *input_dfs, LoadId("deliveries", batch_no))

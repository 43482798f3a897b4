"""Jobs that denormalize a directory of JSON Lines exports into one wide target table.

Each job takes an input directory, a target and an overwrite flag, creates the target if needed,
and returns input line counts. A failed run leaves the target unchanged and is
safe to retry.
"""

from pyspark.sql import SparkSession

from rowloom.functions.lists import Chunking
from rowloom.jobs.loader import Loader, Report
from rowloom.operators.joins import filter_valid_keys, salted_join
from rowloom.operators.nesting import ChildTable, nest
from rowloom.register import (
    CITY_NAME_LOOKUP,
    KEY,
    OCCUPATION_TITLE_LOOKUP,
    get_export_fields,
)
from rowloom.sources.scratch import materialize, scratch_scope
from rowloom.sources.targets import Target, named_target

PERSON_SCORES_SCHEMA = """pessoa_id BIGINT, pessoa_nome STRING, pessoa_doc STRING, pessoa_score BIGINT,
    score1_score1 BIGINT"""
LABELLED_SCORES_SCHEMA = """pessoa_id BIGINT, pessoa_nome STRING, pessoa_city STRING,
    pessoa_birth_city STRING, pessoa_occupation STRING, pessoa_score BIGINT, score1_score1 BIGINT"""
CITY_SCORES_SCHEMA = """pessoa_id BIGINT, pessoa_nome STRING, pessoa_score BIGINT, score1_score1 BIGINT,
    score1_model STRING, city_id BIGINT, city_name STRING, city_state STRING,
    city_population BIGINT"""
NESTED_SCORES_SCHEMA = """pessoa_id BIGINT, pessoa_nome STRING, chunk_no BIGINT,
    scores ARRAY<STRUCT<score1_scored_at: BIGINT, score1_score1: BIGINT>>"""


def person_scores(
    spark: SparkSession,
    input_dir: str,
    target: Target,
    overwrite: bool = True,
    *,
    strict: bool = False,
) -> Report:
    """Join persons to scores on ID, writing one row per matching pair."""
    loader = Loader(spark, input_dir, strict=strict)
    with scratch_scope(spark):
        persons_df, scores_df = loader.tables(
            ("pessoa", get_export_fields("pessoa", "nome", "doc", "score"), KEY),
            ("score1", get_export_fields("score1", "score1"), KEY),
        )
        joined_df = salted_join(persons_df, scores_df, "pessoa_id", "score1_id")
        target.write(joined_df, PERSON_SCORES_SCHEMA, overwrite=overwrite)
    return loader.report()


def publish_person_scores(
    spark: SparkSession,
    input_dir: str,
    table_name: str = "dadosExportados",
    overwrite: bool = True,
    *,
    warehouse: str | None = None,
) -> Report:
    """Publish the person-score join to the catalog so consumers can query it by name."""
    return person_scores(
        spark, input_dir, named_target(spark, table_name, warehouse), overwrite
    )


def labelled_scores(
    spark: SparkSession,
    input_dir: str,
    target: Target,
    overwrite: bool = True,
    *,
    strict: bool = False,
) -> Report:
    """Join persons to scores, looking up city names and occupation titles."""
    loader = Loader(spark, input_dir, strict=strict)
    fields = get_export_fields(
        "pessoa", "nome", "score", "city", "birth_city", "occupation"
    )
    with scratch_scope(spark):
        persons_df, scores_df = loader.tables(
            ("pessoa", fields, KEY, [CITY_NAME_LOOKUP, OCCUPATION_TITLE_LOOKUP]),
            ("score1", get_export_fields("score1", "score1"), KEY),
        )
        joined_df = salted_join(persons_df, scores_df, "pessoa_id", "score1_id")
        target.write(joined_df, LABELLED_SCORES_SCHEMA, overwrite=overwrite)
    return loader.report()


def city_scores(
    spark: SparkSession,
    input_dir: str,
    target: Target,
    overwrite: bool = True,
    *,
    strict: bool = False,
) -> Report:
    """Join persons to their scores and all matching city records.

    Cities are joined first, before the score join fans out the person rows. Persons dropped
    because their city ID is not an integer are reported as ``bad_city``.
    """
    loader = Loader(spark, input_dir, strict=strict)
    fields = get_export_fields("pessoa", "nome", "score", "city")
    with scratch_scope(spark):
        persons_df = loader.table("pessoa", fields, KEY, links=["city"])
        cities_df, scores_df = loader.tables(
            ("city", get_export_fields("city", "name", "state", "population"), KEY),
            ("score1", get_export_fields("score1", "score1", "model"), KEY),
        )
        person_cities_df = salted_join(
            filter_valid_keys(persons_df, "pessoa_id"),
            cities_df,
            "pessoa_city",
            "city_id",
        )
        joined_df = salted_join(
            materialize(person_cities_df, "residents"),
            scores_df,
            "pessoa_id",
            "score1_id",
        )
        target.write(joined_df, CITY_SCORES_SCHEMA, overwrite=overwrite)
    return loader.report()


def nested_scores(
    spark: SparkSession,
    input_dir: str,
    target: Target,
    overwrite: bool = True,
    *,
    strict: bool = False,
    chunking: Chunking = Chunking(),
) -> Report:
    """Nest each person's scores in an array, oldest first, chunking large arrays across rows."""
    loader = Loader(spark, input_dir, strict=strict)
    with scratch_scope(spark):
        persons_df, scores_df = loader.tables(
            ("pessoa", get_export_fields("pessoa", "nome"), KEY),
            ("score1", get_export_fields("score1", "scored_at", "score1"), KEY),
        )
        child_table = ChildTable(
            "scores", scores_df, "score1_id", ["score1_scored_at", "score1_score1"]
        )
        nested_df = nest(
            filter_valid_keys(persons_df, "pessoa_id"),
            "pessoa_id",
            [child_table],
            chunking,
        )
        target.write(nested_df, NESTED_SCORES_SCHEMA, overwrite=overwrite)
    return loader.report()

"""Analytical queries over joined person and score records.

Both exports are pre-aggregated by id before they are joined, so a skewed id with many records does
not blow up the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.operators.aggregates import aggregate
from rowloom.operators.changes import get_latest_per_key
from rowloom.operators.joins import join_aggregates
from rowloom.operators.lookups import Lookup, build_dictionary
from rowloom.operators.records import parse_records
from rowloom.operators.risk import fit_probability
from rowloom.operators.statistics import fit_lines_over_join, percentiles
from rowloom.register import KEY, Register, get_export_fields
from rowloom.sources.scratch import materialize

BAND_WIDTH = 100
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def score_summary_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pair counts, person counts and both mean scores by city, by state and overall."""
    register = Register(spark, data_dir)
    persons = aggregate(
        register.records("pessoa", "score", "city"),
        [KEY, "city AS city_id"],
        "count(*) AS persons",
        "count(score) AS own_count",
        "sum(double(score)) AS own_sum",
    )
    scores = aggregate(
        register.records("score1", "score1"),
        [KEY],
        "count(*) AS scores",
        "count(score1) AS outside_count",
        "sum(double(score1)) AS outside_sum",
    )
    states = build_dictionary(register.lines("city"), Lookup("city", KEY, "state"))
    joined = join_aggregates(persons, KEY, scores)
    with_state = join_aggregates(
        joined, "city_id", states.toDF("city_id", "state"), "left"
    )
    agg_exprs = (
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS grain",
        "sum(persons * scores) AS pair_count",
        "count(DISTINCT id) AS person_count",
        "try_divide(sum(own_sum * scores), sum(own_count * scores)) AS mean_score",
        "try_divide(sum(outside_sum * persons), sum(outside_count * persons)) AS mean_score1",
    )
    summary = with_state.rollup("state", "city_id").agg(*map(F.expr, agg_exprs))
    return summary.selectExpr("grain", "* EXCEPT (grain)")


def _count_by_score_band(register: Register, export: str, field: str) -> DataFrame:
    """Count records per id and score band, excluding null scores."""
    records = register.records(export, field).filter(f"{field} IS NOT NULL")
    band_expr = f"try_subtract({field}, pmod({field}, {BAND_WIDTH})) AS {field}_band"
    return aggregate(records, [KEY, band_expr], f"count(*) AS {field}_records")


def score_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate person scores against external scores, in bands of 100."""
    register = Register(spark, data_dir)
    band_counts = aggregate(
        _count_by_score_band(register, "pessoa", "score").join(
            _count_by_score_band(register, "score1", "score1"), KEY
        ),
        ["score_band", "score1_band"],
        "sum(score_records * score1_records) AS pair_count",
        "count(*) AS person_count",
    )
    share_expr = (
        "pair_count / sum(pair_count) OVER (PARTITION BY score_band) AS band_share"
    )
    return band_counts.selectExpr("*", share_expr)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate external score percentiles per scoring model using a mergeable sketch."""
    lines = Register(spark, data_dir).lines("score1")
    scores = parse_records(
        lines, get_export_fields("score1", "model", "score1")
    ).filter("model IS NOT NULL")
    estimates = percentiles(scores, "model", "score1", PERCENTILES)
    return estimates.selectExpr(
        "model", "pct", "value_count", "estimate AS score_estimate"
    )


def fit_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of external score on person score for each scoring model."""
    register = Register(spark, data_dir)
    person_scores = register.records("pessoa", "score").selectExpr(
        "id AS key", "score AS x"
    )
    external_scores = register.records("score1", "model", "score1")
    external_scores = external_scores.selectExpr(
        "id AS key", "model AS segment", "score1 AS y"
    )
    return fit_lines_over_join(person_scores, external_scores).withColumnRenamed(
        "segment", "model"
    )


def predict_account_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of default from its terms and its holder's score."""
    register = Register(spark, data_dir)
    holders = get_latest_per_key(
        register.records("pessoa", "score"), KEY, ["line_id"], ["score"]
    )
    holders = holders.selectExpr("id AS person_id", "score AS holder_score")
    accounts = register.table("accounts").selectExpr("*", "ln(principal_cents) AS size")
    features = ("holder_score", "rate", "term_months", "size")
    dataset = join_aggregates(accounts, "person_id", holders, "left")
    dataset = materialize(
        dataset.selectExpr("account_id", "defaulted", *features), "accounts"
    )
    return dataset.selectExpr(
        "account_id",
        "holder_score",
        "defaulted IS NOT NULL AS labelled",
        f"{fit_probability(dataset, 'defaulted', features)} AS default_probability",
    )

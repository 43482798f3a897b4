"""Test sketch and model estimates against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from rowloom.operators.keys import find_frequent_keys
from rowloom.operators.risk import fit_probability
from rowloom.plans.audits import approx_hot_keys
from rowloom.plans.scores import (
    PERCENTILES,
    approx_score_quantiles,
    predict_account_default,
)
from rowloom.sql_checks import with_views
from tests.support import make_df, run_sql


@pytest.fixture(params=["sample_register", "awkward_register"])
def folder(request):
    return str(request.getfixturevalue(request.param))


def query_exact_rows(register_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(register_dir, with_views(sql)).to_pylist()
    ]


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    sql = """SELECT model, list(score1 ORDER BY score1) FROM score1_records
             WHERE model IS NOT NULL AND score1 IS NOT NULL GROUP BY model"""
    scores_by_model = dict(query_exact_rows(folder, sql))
    rows = approx_score_quantiles(spark, folder).collect()
    assert len(rows) == len(scores_by_model) * len(PERCENTILES)
    for model, pct, count, estimate in rows:
        min_rank = bisect_left(scores_by_model[model], estimate) + 1
        max_rank = bisect_right(scores_by_model[model], estimate)
        tolerance = count / 100 + 1
        assert count == len(scores_by_model[model]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_hot_keys_include_all_heavy_hitters_and_no_rare_keys(spark, folder):
    counts = dict(
        query_exact_rows(
            folder, "SELECT account_id, count(account_id) FROM payments GROUP BY ALL"
        )
    )
    total = sum(counts.values())
    hot_key_rows = approx_hot_keys(spark, folder).collect()
    heavy_hitters = {key for key in counts if counts[key] >= total / 100}
    assert heavy_hitters <= {row.account_id for row in hot_key_rows}
    for key, estimate, keyed_rows in hot_key_rows:
        assert (
            keyed_rows == total
            and abs(estimate - counts[key]) <= total / 200 <= counts[key]
        )


def test_detects_key_at_frequency_threshold_in_million_rows(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS k"
    )
    df = spark.range(10**6).selectExpr(key_expr)
    [(frequent_key, estimate, total)] = find_frequent_keys(df, "k", 0.01).collect()
    assert (frequent_key, total) == (-1, 10**6) and abs(estimate - 10_000) <= 2_500


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def fit_baseline_probabilities(features, labels):
    """Fit an exact logistic regression on mean-imputed features and return its probabilities."""
    features = np.where(np.isfinite(features), features, np.nan)
    standardized = np.nan_to_num(
        (features - np.nanmean(features, 0)) / np.nanstd(features, 0)
    )
    x = np.column_stack([np.ones(len(labels)), standardized])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.lstsq(
            x.T @ (x * (p * (1 - p))[:, None]), x.T @ (labels - p)
        )[0]
    return p


def test_default_risk_log_loss_matches_logistic_baseline(spark, folder):
    sql = """SELECT account_id, score, rate, term_months, defaulted FROM accounts
             LEFT JOIN (SELECT id, arg_max_null(score, line_id) AS score
                        FROM pessoa_records GROUP BY id)
             ON id = person_id ORDER BY account_id"""
    accounts = query_exact_rows(folder, sql)
    predictions = sorted(predict_account_default(spark, folder).collect())
    assert [row[:3] for row in predictions] == [
        (a[0], a[1], a[4] is not None) for a in accounts
    ]
    assert all(0 < row.default_probability < 1 for row in predictions)
    labelled_rows = np.array(
        [(*a[1:], row[3]) for a, row in zip(accounts, predictions) if row.labelled],
        float,
    )
    features = labelled_rows[:, :3]
    labels = labelled_rows[:, 3]
    probabilities = labelled_rows[:, 4]
    baseline_loss = log_loss(fit_baseline_probabilities(features, labels), labels)
    assert log_loss(probabilities, labels) <= 1.002 * baseline_loss


def test_model_generalizes_despite_outliers_and_non_finite_values(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(500, 100, 6000)
    true_probs = 1 / (1 + np.exp((x - 450) / 50))
    labels = rng.random(6000) < true_probs
    x[:4] = 1e300, -1e308, np.nan, np.inf
    data = [
        (n, float(x[n]), bool(labels[n]) if n < 4000 else None) for n in range(6000)
    ]
    data = make_df(spark, data, "n BIGINT, x DOUBLE, bad BOOLEAN")
    predictions = sorted(
        data.selectExpr("n", fit_probability(data, "bad", ["x"])).collect()
    )
    held_out_probs = np.array([probability for _, probability in predictions[4000:]])
    assert log_loss(held_out_probs, labels[4000:]) < 1.02 * log_loss(
        true_probs[4000:], labels[4000:]
    )


@pytest.mark.parametrize("labels", [(None, None), (True, True), (True, False)])
def test_probabilities_stay_between_zero_and_one_with_degenerate_training_data(
    spark, labels
):
    df = make_df(
        spark, zip([1.0, 2.0, 1e308], [*labels, None]), "x DOUBLE, bad BOOLEAN"
    )
    assert all(
        0 < p < 1 for (p,) in df.selectExpr(fit_probability(df, "bad", ["x"])).collect()
    )

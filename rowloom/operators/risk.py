"""Logistic regression that is robust to missing values and outliers in denormalized data."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.conversions import finite_or_null
from rowloom.functions.sql import quoted

# Minimal regularization to keep the weights finite when a rare feature separates the classes.
_REG_PARAM = 1e-6
_MAX_LOG_ODDS = 20
_QUANTILES = [0.0, 0.02, 0.5, 0.98, 1.0]


def _finite_double_expr(column: str) -> str:
    return finite_or_null(f"double({quoted(column)})")


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def _feature_exprs(
    column: str, quantiles: Sequence[float], has_gaps: bool
) -> list[str]:
    """Build a clipped, scaled feature, plus null flags and outlier flags and magnitudes as needed.

    Together the features linearly span the raw column for any imputed value, while preventing an
    extreme outlier from compressing the scale of the other values.
    """
    if not quantiles:
        return []
    value = _finite_double_expr(column)
    minimum, p02, median, p98, maximum = quantiles
    spread = p98 - p02 or 1.0
    lower = max(minimum, p02 - spread)
    upper = min(maximum, p98 + spread)
    imputed = f"coalesce({value}, {_double_literal(median)})"
    clipped = f"least(greatest({imputed}, {_double_literal(lower)}), {_double_literal(upper)})"
    features = (
        [f"({clipped} - {_double_literal(median)}) / {_double_literal(spread)}"]
        if lower < upper
        else []
    )
    if has_gaps:
        features.append(f"double({value} IS NULL)")
    for op, bound, extreme in (("<", lower, minimum), (">", upper, maximum)):
        if extreme != bound:
            is_outlier = f"{imputed} {op} {_double_literal(bound)}"
            scale = _double_literal(max(abs(extreme), abs(bound)))
            features += [
                f"double({is_outlier})",
                f"if({is_outlier}, {imputed} / {scale}, 0)",
            ]
    return features


def fit_probability(df: DataFrame, label: str, columns: Sequence[str]) -> str:
    """Fit a model of a boolean ``label`` on numeric columns and return its probability as SQL.

    Training makes several passes over all labelled rows, so ``df`` should be cheap to scan. The
    probability is strictly between 0 and 1 for any input, including null and non-finite values.
    """
    labelled = df.filter(f"{quoted(label)} IS NOT NULL")
    numeric_df = labelled.selectExpr(
        *(f"{_finite_double_expr(c)} AS x{index}" for index, c in enumerate(columns))
    )
    column_quantiles = numeric_df.approxQuantile(numeric_df.columns, _QUANTILES, 0.005)
    count_exprs = (f"count({_finite_double_expr(column)})" for column in columns)
    total, positives, *finite_counts = labelled.selectExpr(
        "count(*)", f"count_if({quoted(label)})", *count_exprs
    ).first()
    features = [
        feature
        for column, quantiles, count in zip(columns, column_quantiles, finite_counts)
        for feature in _feature_exprs(column, quantiles, has_gaps=count < total)
    ]
    if features and 0 < positives < total:
        vector = array_to_vector(F.expr(f"array({', '.join(features)})")).alias(
            "features"
        )
        train_df = labelled.select(F.expr(f"double({quoted(label)}) AS label"), vector)
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5, maxIter=200).fit(
            train_df
        )
        terms = (
            f"{_double_literal(w)} * ({f})"
            for w, f in zip(model.coefficients.toArray(), features)
        )
        log_odds = " + ".join([_double_literal(model.intercept), *terms])
    else:
        log_odds = _double_literal(
            math.log((positives + 0.5) / (total - positives + 0.5))
        )
    return f"1 / (1 + exp(-least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"

"""Linear models, fitted with MLlib and scored with native column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, floor

from lanewatch.models.store import settle

INTERCEPT = "intercept"

_HOLDOUT_MODULUS = 5
_SCORE_BINS = 1000

# Coefficients keyed by feature column name, plus the intercept.
Weights = Mapping[str, float]


def held_out() -> Column:
    """Flag the rows in the holdout set. The split is by game to prevent data leakage."""
    return (col("game") % _HOLDOUT_MODULUS == 0).alias("held_out")


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    ridge: float,
    intercept: bool = True,
) -> Weights:
    """Fit a logistic regression on a boolean label; predict 0.5 unless both classes are present."""
    if tuple(df.agg(F.min(label_col), F.max(label_col)).first()) != (False, True):
        return {INTERCEPT: 0.0}
    estimator = LogisticRegression(
        regParam=ridge, fitIntercept=intercept, maxIter=40, tol=1e-5
    )
    return _fit(estimator, df, feature_cols, label_col)


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, ridge: float
) -> Weights:
    """Fit a ridge regression in a single pass; return no weights if the input is empty."""
    if df.isEmpty():
        return {}
    return _fit(
        LinearRegression(regParam=ridge, solver="normal"), df, feature_cols, label_col
    )


def linear_score(weights: Weights) -> Column:
    """Return the weighted sum of the features plus the intercept; null if ``weights`` is empty."""
    terms = [
        f"{weight!r}D" if name == INTERCEPT else f"{weight!r}D * {name}"
        for name, weight in sorted(weights.items())
    ]
    return expr(" + ".join(terms) or "double(NULL)")


def probability(weights: Weights) -> Column:
    """Apply the logistic function to :func:`linear_score`."""
    return 1 / (1 + exp(-linear_score(weights)))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Approximate the ROC AUC from a histogram of scores in the range [0, 1]."""
    histogram = df.groupBy(floor(col(score_col) * _SCORE_BINS).alias("step")).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    concordant_pairs = total_pos = total_neg = 0
    for _, positives, negatives in sorted(histogram.collect()):
        concordant_pairs += positives * (total_neg + negatives / 2)
        total_pos = total_pos + positives
        total_neg = total_neg + negatives
    return (
        concordant_pairs / (total_pos * total_neg) if total_pos and total_neg else None
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> Weights:
    vector = array_to_vector(array(*feature_cols).cast("array<double>"))
    model = estimator.fit(
        df.select(
            vector.alias("features"), col(label_col).cast("double").alias("label")
        )
    )
    weights = [*model.coefficients.toArray().tolist(), model.intercept]
    return dict(zip([*feature_cols, INTERCEPT], map(settle, weights)))

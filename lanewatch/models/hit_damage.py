"""Regression model for a hit's expected damage, given the attacker and target states.

Bonuses and armour are multiplicative, so the model is log-linear. The log transform also keeps the
few extreme outliers, which the model is meant to detect, from skewing the fit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, when

from lanewatch.models import linear
from lanewatch.operators.exchanges import hit_states

_FEATURES = {
    "log_nominal_damage": "log1p(greatest(attacker_damage_min / 2 + attacker_damage_max / 2, 0))",
    "log_attacker_level": "log1p(greatest(attacker_level, 0))",
    "target_is_known": "double(target_level IS NOT NULL)",
    "log_target_agility": "log1p(greatest(target_agility, 0))",
    "log_target_level": "log1p(greatest(target_level, 0))",
}
# Upper bound that keeps exp() from overflowing to infinity.
_MAX_LOG_AMOUNT = 709.0


def examples(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Build features for each hit with a positive ``amount`` and a known attacker."""
    state_columns = ["level", "damage_min", "damage_max", "agility"]
    return (
        hit_states(hits.filter("amount > 0"), messages, state_columns)
        .filter("attacker_level IS NOT NULL")
        .select(
            "seq",
            "game",
            linear.held_out(),
            "amount",
            *(F.expr(expr).alias(name) for name, expr in _FEATURES.items()),
        )
    )


def fit(df: DataFrame) -> linear.Weights:
    """Fit a ridge regression of log damage on the training split."""
    train_df = df.filter("NOT held_out").withColumn("log_amount", log("amount"))
    return linear.fit_least_squares(train_df, list(_FEATURES), "log_amount", ridge=1e-5)


def score(df: DataFrame, weights: linear.Weights) -> DataFrame:
    """Replace the features with ``expected_amount`` and ``residual`` (actual minus expected)."""
    log_amount = linear.linear_score(weights)
    clipped = when(log_amount > _MAX_LOG_AMOUNT, _MAX_LOG_AMOUNT).otherwise(log_amount)
    predictions = df.withColumn("expected_amount", exp(clipped)).drop(*_FEATURES)
    return predictions.selectExpr("*", "amount - expected_amount AS residual")


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the held-out mean absolute error of the model and of a training-mean baseline."""
    train_mean = predictions.filter("NOT held_out").select(avg("amount")).scalar()
    errors = predictions.filter("held_out").select(
        "residual", (col("amount") - train_mean).alias("baseline")
    )
    metrics = errors.selectExpr(
        "avg(abs(residual)) AS held_out_absolute_error",
        "avg(abs(baseline)) AS baseline_absolute_error",
    )
    return metrics.first().asDict()

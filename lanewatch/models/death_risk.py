"""Predict the probability that a living hero dies in the next few seconds from its history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from lanewatch.functions.times import to_micros
from lanewatch.models import linear
from lanewatch.operators.snapshots import find_hero_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.properties import ALIVE, EVENT_ORDER, HERO_KEYS

PREDICTION_HORIZON = timedelta(seconds=10)

_FEATURES = {
    "health_share": "greatest(health, 0) / greatest(peak_health, 1)",
    "just_hurt": "coalesce(exp((last_hurt - now) / 5e6), 0)",
    "log_level": "log1p(greatest(level, 0))",
}


def build_examples(
    messages_df: DataFrame, horizon: timedelta = PREDICTION_HORIZON
) -> DataFrame:
    """Build features and a label per snapshot of a living hero. Only the label uses future data."""
    snapshots_df = hero_snapshots(
        messages_df, ["life_state", "health", "level"], previous=["health"]
    )
    timestamped_df = snapshots_df.withColumn("now", unix_micros("event_time"))
    labelled_df = ordered.scan(
        timestamped_df.withColumn(
            "dead_at", expr(f"if(life_state = {ALIVE}, NULL, now)")
        ),
        HERO_KEYS,
        EVENT_ORDER,
        find_hero_cuts(messages_df),
        peak_health=ordered.maximum("health"),
        last_hurt=ordered.maximum(expr("if(health < previous_health, now, NULL)")),
        next_death=ordered.following("dead_at"),
    )
    return labelled_df.filter(col("life_state") == ALIVE).select(
        "seq",
        *HERO_KEYS,
        linear.held_out(),
        expr(f"coalesce(next_death - now <= {to_micros(horizon)}, false) AS dies_soon"),
        *(expr(sql_expr).alias(name) for name, sql_expr in _FEATURES.items()),
    )


def fit(examples_df: DataFrame) -> linear.Weights:
    """Fit a logistic regression on the examples that are not held out."""
    return linear.fit_logistic(
        examples_df.filter("NOT held_out"), list(_FEATURES), "dies_soon", ridge=1e-4
    )


def score(examples_df: DataFrame, weights: linear.Weights) -> DataFrame:
    """Replace the feature columns with ``risk``, the predicted probability of dying soon."""
    return examples_df.withColumn("risk", linear.probability(weights)).drop(*_FEATURES)


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC on the held-out set; random guessing scores 0.5."""
    return {
        "held_out_auc": linear.area_under_roc(
            scored_df.filter("held_out"), "risk", "dies_soon"
        )
    }

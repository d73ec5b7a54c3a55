"""Win probability model for team 2, based on its leads at the end of each minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanewatch.models import linear
from lanewatch.operators import matches, teams
from lanewatch.plans import ordered
from lanewatch.plans.slices import NO_CUTS
from lanewatch.properties import TEAMS

# Normalize experience and level leads: by chance alone they grow roughly as sqrt(time played).
_FEATURES = {
    "xp_pace": "xp_lead / sqrt(minutes_played)",
    "level_pace": "level_lead / sqrt(minutes_played)",
    "alive_lead": "alive_lead",
}


def build_examples(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build features and a label per game and minute. No feature uses data from a later minute."""
    timeline = teams.build_lead_timeline(
        messages, ["level_lead", "xp_lead", "alive_lead"]
    )
    running_count = ordered.total(lit(1))
    return (
        ordered.scan(
            timeline, ["game"], ["minute_start"], NO_CUTS, minutes_played=running_count
        )
        .join(matches.get_winners(outcomes), "game", "left")
        .select(
            "game",
            "minute_start",
            linear.held_out(),
            (col("winner_team") == TEAMS[0]).alias("team2_won"),
            *(F.expr(expr).alias(name) for name, expr in _FEATURES.items()),
        )
    )


def fit(df: DataFrame) -> linear.Weights:
    """Fit on the labelled training rows. There is no intercept, so zero leads predict 0.5."""
    train_df = df.filter("NOT held_out AND team2_won IS NOT NULL")
    return linear.fit_logistic(
        train_df, list(_FEATURES), "team2_won", ridge=3e-3, intercept=False
    )


def score(df: DataFrame, weights: linear.Weights) -> DataFrame:
    """Replace the features with the ``probability`` that team 2 wins."""
    return df.withColumn("probability", linear.probability(weights)).drop(*_FEATURES)


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the held-out mean squared error of the model and of a training-win-rate baseline."""
    mse, train_rate, held_out_rate = predictions.selectExpr(
        "avg(pow(probability - int(team2_won), 2)) FILTER (WHERE held_out)",
        "avg(int(team2_won)) FILTER (WHERE NOT held_out)",
        "avg(int(team2_won)) FILTER (WHERE held_out)",
    ).first()
    baseline_mse = None
    if train_rate is not None and held_out_rate is not None:
        baseline_mse = (train_rate - held_out_rate) ** 2 + held_out_rate * (
            1 - held_out_rate
        )
    return {"held_out_squared_error": mse, "baseline_squared_error": baseline_mse}

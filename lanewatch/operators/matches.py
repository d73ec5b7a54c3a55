"""Game-level analytics: summaries, hero picks, win rates and sampling for replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lanewatch.operators.heroes import health_change, is_death
from lanewatch.operators.snapshots import (
    get_final_snapshots,
    hero_snapshots,
    share_messages,
)
from lanewatch.operators.teams import compute_team_levels
from lanewatch.plans.reuse import materialize
from lanewatch.properties import EVENT_ORDER, HERO_KEYS, TEAMS

_PARTNERS_PER_BLOCK = 256


def summarize_games(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one summary row per game that has at least one snapshot or hit."""
    columns = ["health", "life_state"]
    messages = share_messages(messages, [*columns, "team_number", "level"])
    per_hero = (
        hero_snapshots(messages, columns, previous=columns)
        .groupBy(*HERO_KEYS)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count_if(is_death()).alias("deaths"),
            F.sum(greatest(health_change(), lit(0))).alias("health_gained"),
        )
    )
    per_hit = hits.selectExpr(
        "game",
        "combat_time AS first_time",
        "combat_time AS last_time",
        "attacker",
        "amount",
    )
    final_levels = (
        compute_team_levels(messages)
        .groupBy("game", "team_number")
        .agg(max_by("total_level", struct(*EVENT_ORDER)).alias("level"))
    )
    return (
        per_hero.unionByName(per_hit, allowMissingColumns=True)
        .unionByName(final_levels, allowMissingColumns=True)
        .groupBy("game")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count("name").alias("heroes"),
            zeroifnull(F.sum("deaths")).alias("deaths"),
            count("attacker").alias("hits"),
            zeroifnull(F.sum("amount")).alias("damage_total"),
            zeroifnull(F.sum("health_gained")).alias("health_gained"),
            *(
                expr(
                    f"max(level) FILTER (WHERE team_number = {team}) AS team{team}_level"
                )
                for team in TEAMS
            ),
        )
    )


def get_winners(outcomes: DataFrame) -> DataFrame:
    """Return ``game, winner_team`` for each game won by one of the two teams."""
    decided = outcomes.filter(col("winner_team").isin(*TEAMS))
    return decided.select("game", "winner_team").distinct()


def get_hero_picks(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each game's heroes with their final team and a ``won`` flag (null if undecided)."""
    return (
        get_final_snapshots(messages, ["team_number"])
        .join(get_winners(outcomes), "game", "left")
        .selectExpr(*HERO_KEYS, "team_number", "team_number = winner_team AS won")
    )


def compute_pick_win_rates(picks: DataFrame) -> DataFrame:
    """Compute each hero's pick rate, and its win rate in decided games."""
    picks = materialize(picks)
    total_games = picks.select(count_distinct("game")).scalar()
    return _aggregate_win_rates(picks).select(
        "name",
        "games",
        (col("games") / total_games).alias("pick_rate"),
        "decided",
        "wins",
        "win_rate",
    )


def compute_pair_win_rates(picks: DataFrame) -> DataFrame:
    """Compute each hero's win rate per ally and enemy, and the lift over its overall win rate.

    The output requires every pair of heroes in a game. To limit skew, the self-join is salted with
    a block number, so a game with a very large roster isn't handled by a single task.
    """
    decided_picks = materialize(picks.filter("won IS NOT NULL"))
    block_counts = decided_picks.groupBy("game").agg(
        ceil(count("*") / _PARTNERS_PER_BLOCK).alias("blocks")
    )
    heroes = decided_picks.join(block_counts, "game")
    other_heroes = heroes.selectExpr(
        "game",
        "pmod(xxhash64(name), blocks) AS block",
        "name AS other_name",
        "team_number AS other_team",
    )
    relation = expr("if(team_number = other_team, 'ally', 'enemy') AS relation")
    pairs = (
        heroes.selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
        .join(other_heroes, ["game", "block"])
        .filter("name != other_name")
        .groupBy("name", "other_name", relation)
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
        .selectExpr("*", "wins / games AS win_rate")
    )
    baseline_rates = _aggregate_win_rates(decided_picks).selectExpr(
        "name", "win_rate AS own_rate"
    )
    return pairs.join(baseline_rates, "name").select(
        *pairs.columns, try_divide("win_rate", "own_rate").alias("lift")
    )


def _aggregate_win_rates(picks: DataFrame) -> DataFrame:
    return picks.groupBy("name").agg(
        count("*").alias("games"),
        count("won").alias("decided"),
        count_if("won").alias("wins"),
        try_divide(count_if("won"), count("won")).alias("win_rate"),
    )


def sample_games(
    hero_records: DataFrame,
    combat_records: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Sample a ``fraction`` of the games (at least one), with their record counts in both feeds.

    Sampling uses a hash of only the game ID and ``seed``, so it is deterministic and independent
    of row order and game size.
    """
    game_hash = xxhash64(lit(seed), "game")
    games = materialize(
        hero_records.selectExpr("game", "true AS in_hero_feed")
        .unionByName(combat_records.selectExpr("game", "false AS in_hero_feed"))
        .groupBy("game")
        .agg(
            count_if("in_hero_feed").alias("hero_records"),
            count_if(~col("in_hero_feed")).alias("combat_records"),
        )
    )
    is_sampled = game_hash / 2.0**64 + 0.5 < fraction
    return games.filter(
        is_sampled | (game_hash == games.select(F.min(game_hash)).scalar())
    )

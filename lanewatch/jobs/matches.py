"""Batch jobs for game-level statistics and sampling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.inputs import read_hits, read_messages
from lanewatch.operators import decode, matches
from lanewatch.session import run_concurrently
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.tables import read_table, table_path


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per game from both feeds."""
    return matches.summarize_games(
        read_messages(spark, data_dir), read_hits(spark, data_dir)
    )


def hero_pick_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pick rate and win rate for each hero."""
    return matches.compute_pick_win_rates(_read_picks(spark, data_dir))


def hero_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates for hero pairs, as teammates and as opponents."""
    return matches.compute_pair_win_rates(_read_picks(spark, data_dir))


def match_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Build a replay dataset by randomly sampling a ``fraction`` of whole games from both feeds.

    Valid records are written unchanged, so ``output`` can be used as a data directory. It must
    not already contain feed tables. Returns the sampled games with their record counts.
    """
    validators = {
        "hero_feed": decode.valid_hero_records,
        "combat_feed": decode.valid_combat_records,
    }
    raw_dfs = {name: read_table(spark, data_dir, name) for name in validators}
    valid_dfs = {name: validate(raw_dfs[name]) for name, validate in validators.items()}
    sampled_games_df = matches.sample_games(
        valid_dfs["hero_feed"], valid_dfs["combat_feed"], fraction, seed
    )
    output_folder = resolve_output_folder(spark, output, "sample")

    def write_feed(name: str) -> None:
        sampled_feed_df = (
            valid_dfs[name]
            .join(sampled_games_df, "game", "left_semi")
            .select(*raw_dfs[name].columns)
        )
        sampled_feed_df.write.parquet(table_path(output_folder.path, name))

    run_concurrently(spark, *(partial(write_feed, name) for name in validators))
    return sampled_games_df


def _read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes_df = read_table(spark, data_dir, "match_outcomes")
    return matches.get_hero_picks(read_messages(spark, data_dir), outcomes_df)

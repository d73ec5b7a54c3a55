"""Feed health metrics: late-arriving records, offset gaps, volume and hero name mismatches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from lanewatch.functions.names import hero_key
from lanewatch.functions.times import (
    HOUR,
    floor_time,
    millis_between,
    utc_date,
    utc_hour_label,
)
from lanewatch.plans import ordered
from lanewatch.plans.reuse import materialize
from lanewatch.plans.slices import find_cuts
from lanewatch.properties import HERO_KEYS

ALL_TIME = "all"


def union_feeds(feeds: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the ``columns`` of several feeds, with each row's source feed name in ``feed``."""
    labelled = (
        df.select(lit(name).alias("feed"), *columns) for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def compute_lateness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count out-of-order records and measure their lateness, per feed and UTC day."""
    records = union_feeds(feeds, "seq", "record_time")
    cuts = find_cuts(records, ["feed"], ["seq"])
    records = ordered.scan(
        records, ["feed"], ["seq"], cuts, newest=ordered.maximum("record_time")
    )
    late_ms = millis_between("record_time", "newest")
    return records.groupBy("feed", utc_date("record_time").alias("record_day")).agg(
        count("*").alias("records"),
        count_if(late_ms > 0).alias("late"),
        count_if(late_ms > 10_000).alias("over_10s"),
        count_if(late_ms > 120_000).alias("over_2min"),
        F.max(late_ms).alias("max_late_ms"),
    )


def find_offset_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find the missing offset ranges in each shard, with the record times before and after."""
    shard_keys = ["feed", "shard"]
    records = union_feeds(feeds, "shard", "shard_offset", "record_time")
    with_previous = ordered.scan(
        records.groupBy(*shard_keys, "shard_offset").agg(
            F.min("record_time").alias("time_after")
        ),
        shard_keys,
        ["shard_offset"],
        find_cuts(records, shard_keys, ["shard_offset"]),
        offset_before=ordered.previous("shard_offset"),
        time_before=ordered.previous("time_after"),
    )
    return with_previous.filter("offset_before + 1 < shard_offset").selectExpr(
        *shard_keys,
        "offset_before + 1 AS first_missing",
        "shard_offset - 1 AS last_missing",
        "shard_offset - 1 - offset_before AS missing",
        "time_before",
        "time_after",
    )


def summarize_activity(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count messages and approximate distinct games and heroes per UTC hour, per day and overall.

    The feed is scanned once into hourly HyperLogLog sketches, which are merged for longer periods.
    The default sketch size gives a standard error of 0.8%.
    """
    hourly_sketches = messages.groupBy(
        floor_time("event_time", HOUR).alias("hour")
    ).agg(
        count("*").alias("messages"),
        hll_sketch_agg("game", lg_config_k).alias("games"),
        hll_sketch_agg(xxhash64(*HERO_KEYS), lg_config_k).alias("heroes"),
    )
    periods = array(
        utc_hour_label("hour"), utc_date("hour").cast("string"), lit(ALL_TIME)
    )
    return (
        hourly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("games")).alias("games"),
            hll_sketch_estimate(hll_union_agg("heroes")).alias("heroes"),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the heroes that account for at least ``min_share`` of messages, with exact counts."""
    counts = materialize(messages.groupBy(*HERO_KEYS).agg(count("*").alias("messages")))
    return counts.withColumn(
        "total_messages", counts.select(F.sum("messages")).scalar()
    ).filter(col("messages") >= min_share * col("total_messages"))


def reconcile_hero_names(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Count name variants and rows per hero key in each feed, and hits with no matching message."""
    name_counts = (
        messages.selectExpr("game", "name", "true AS in_hero_feed")
        .unionByName(
            hits.selectExpr("game", "attacker AS name", "false AS in_hero_feed")
        )
        .groupBy("game", "name")
        .agg(
            count_if("in_hero_feed").alias("messages"),
            count_if(~col("in_hero_feed")).alias("hits"),
        )
        .withColumn("hero_key", hero_key("name"))
    )
    per_game_or_name = name_counts.groupingSets(
        [["hero_key", "game"], ["hero_key", "name"]], "hero_key", "game", "name"
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("hits").alias("hits"),
        (grouping("name") == 1).alias("is_game"),
    )
    return per_game_or_name.groupBy("hero_key").agg(
        expr("count_if(NOT is_game AND messages > 0) AS entity_names"),
        expr("count_if(NOT is_game AND hits > 0) AS combat_names"),
        expr("sum(if(is_game, messages, 0)) AS messages"),
        expr("sum(if(is_game, hits, 0)) AS hits"),
        expr("count_if(is_game AND messages > 0 AND hits > 0) AS games_in_both"),
        expr("sum(if(is_game AND messages = 0, hits, 0)) AS orphan_hits"),
    )

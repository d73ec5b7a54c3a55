"""Tests that salted plans match unsalted results and spread hot keys across tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lanewatch.llm import frames
from tests.llm.corpus import sort_rows
from tests.support import settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def skewed(spark):
    return spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS key")


def max_task_share_of_hot_key(df):
    pdf = df.toArrow().to_pandas()
    return pdf[pdf.key == -1].task.value_counts(normalize=True).max()


def test_salted_join_matches_regular_join_and_spreads_hot_key(spark):
    df = skewed(spark)
    lookup_df = spark.range(-1, 700).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = frames.salted_join(df, lookup_df, ["key"], "id", "left")
        assert sort_rows(joined_df) == sort_rows(df.join(lookup_df, "key", "left"))
        assert (
            max_task_share_of_hot_key(
                joined_df.withColumn("task", spark_partition_id())
            )
            < 0.2
        )


def test_join_of_stored_tables_splits_skewed_partition(spark):
    df = frames.store(
        spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    )
    lookup_df = frames.store(
        spark.range(-1, 700).selectExpr("id AS key", "id * 2 AS value")
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS | skew_join_settings):
        joined_df = df.join(lookup_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        assert max_task_share_of_hot_key(frames.store(joined_df)) < 0.4


def test_flags_duplicates_across_salts(spark):
    df = skewed(spark)
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        flagged_df = frames.flag_duplicates(df.union(df), "key", ["id"])
        first_per_key_df = flagged_df.where("NOT has_earlier").select(
            "key", "id", "has_later"
        )
        assert flagged_df.count() == 3000
        expected = df.groupBy("key").agg(F.min("id"), count("*") > 1)
        assert sort_rows(first_per_key_df) == sort_rows(expected)

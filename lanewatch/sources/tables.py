"""The input tables: one Parquet table per name in a data folder, each with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

HERO_FEED = "hero_feed"
COMBAT_FEED = "combat_feed"
FEED_SCHEMA = (
    "seq bigint, shard int, shard_offset bigint, game_key bigint, "
    "record_time timestamp, payload string"
)

SCHEMAS = {
    HERO_FEED: FEED_SCHEMA,
    COMBAT_FEED: FEED_SCHEMA,
    "output_feed": (
        "seq bigint, shard int, shard_offset bigint, run_id bigint, "
        "record_time timestamp, payload string"
    ),
    "run_events": (
        "run_id bigint, job_name string, event_kind string, "
        "event_time timestamp, num_input_rows bigint"
    ),
    "match_outcomes": "game bigint, winner_team int",
    "xml_files": "doc_id bigint, file_path string, xml_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit ``schema``."""
    return spark.read.schema(schema).parquet(path)

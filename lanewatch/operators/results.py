"""Serialize job output for the result topic, and parse the records read from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit
from pyspark.sql.types import StructType

from lanewatch.functions import records
from lanewatch.functions.times import millis_between
from lanewatch.plans.reuse import evaluate_once

# Numeric fields published by the jobs, and candidate hero name fields in order of precedence.
MEASURE_FIELDS = (
    "level",
    "health",
    "xp",
    "strength",
    "agility",
    "intellect",
    "worldX",
    "worldY",
    "damageTotal",
    "attackEfficiency",
    "teamNumber",
    "totalLevel",
)
HERO_FIELDS = ("name", "attacker", "attackerName")


def encode(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialize each row to a JSON ``payload``; columns in ``keep`` are passed through instead."""
    schema = StructType([field for field in df.schema if field.name not in keep])
    return df.select(*keep, records.encode_record(schema).alias("payload"))


def decode(topic: DataFrame, schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the payloads in ``topic`` using ``schema``, passing through the columns in ``keep``."""
    row_schema = StructType.fromDDL(schema)
    parsed = evaluate_once(
        topic, record=from_json("payload", records.record_schema(row_schema))
    )
    fields = (
        col(f"record.{records.field_name(name)}").alias(name)
        for name in row_schema.names
    )
    return parsed.select(*keep, *fields)


def compute_latency_with_schema(topic: DataFrame, schema: str) -> DataFrame:
    """Compute ``latency_ms`` per record using one job's ``schema``; null without an event time."""
    decoded = decode(
        topic.withColumnRenamed("record_time", "written"), schema, keep=("written",)
    )
    time_columns = [
        name for name in decoded.columns if records.field_name(name) == "eventTime"
    ]
    event_time = col(time_columns[0]) if time_columns else lit(None).cast("timestamp")
    return decoded.select(millis_between(event_time, "written").alias("latency_ms"))


def measures(topic: DataFrame) -> DataFrame:
    """Unpivot a topic shared by multiple jobs into one row per record and numeric measure."""
    fields = [f"{name}: variant" for name in ("game", *HERO_FIELDS, *MEASURE_FIELDS)]
    valid_records = _with_parsed_record(topic, fields).filter("record IS NOT NULL")
    with_dimensions = evaluate_once(
        valid_records.select("seq", "record"),
        game=records.json_integer("record.game"),
        hero=coalesce(*(records.json_string(f"record.{name}") for name in HERO_FIELDS)),
        event_time=records.parse_instant(col("record.eventTime")),
    )
    stack_args = ", ".join(f"'{name}', record.{name}" for name in MEASURE_FIELDS)
    unpivoted = with_dimensions.selectExpr(
        "*", f"stack({len(MEASURE_FIELDS)}, {stack_args}) AS (measure, value)"
    ).filter("value IS NOT NULL")
    return (
        evaluate_once(unpivoted, measure_value=records.json_number("value"))
        .filter("measure_value IS NOT NULL")
        .select("seq", "measure", "measure_value", "game", "hero", "event_time")
    )


def find_malformed_records(topic: DataFrame) -> DataFrame:
    """Return the records whose payload is not a single valid JSON object."""
    return _with_parsed_record(topic, []).filter("record IS NULL").drop("record")


def with_latency(topic: DataFrame) -> DataFrame:
    """Add ``event_time`` and the event-to-write ``latency_ms``; both are null if parsing fails."""
    event_time = records.parse_instant(col("record.eventTime"))
    return (
        evaluate_once(_with_parsed_record(topic, []), event_time=event_time)
        .withColumn("latency_ms", millis_between("event_time", "record_time"))
        .drop("record")
    )


def _with_parsed_record(topic: DataFrame, fields: list[str]) -> DataFrame:
    """Add a ``record`` struct of ``eventTime`` and ``fields``; null for malformed payloads."""
    fields_ddl = ", ".join(["eventTime: string", *fields])
    return (
        evaluate_once(topic, parsed=records.parse_json_strict("payload", fields_ddl))
        .withColumn("record", records.extract_valid_object("payload", "parsed"))
        .drop("parsed")
    )

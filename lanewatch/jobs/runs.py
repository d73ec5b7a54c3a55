"""Batch jobs over the result records and event logs of streaming runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewatch.functions.times import floor_time
from lanewatch.jobs.inputs import read_messages
from lanewatch.operators import results, runs, selections, snapshots
from lanewatch.sources.commits import publish
from lanewatch.sources.feeds import Topic
from lanewatch.sources.tables import read_table


def result_records_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recorded hero attributes as JSON records in the format of the result topic."""
    hero_snapshots = snapshots.hero_snapshots(
        read_messages(spark, data_dir), selections.PROGRESS_COLUMNS
    )
    attributes = selections.hero_attributes(hero_snapshots).withColumn(
        "event_time", floor_time("event_time", timedelta(milliseconds=1))
    )
    return results.encode(attributes, keep=("seq",))


def result_records_decode(
    spark: SparkSession, data_dir: str, *, quarantine: str | None = None
) -> DataFrame:
    """Parse the mixed-schema JSON result topic into one typed table of measures.

    Payloads that are not JSON objects are excluded, and written to ``quarantine`` if given.
    """
    records = read_table(spark, data_dir, "output_feed")
    if quarantine:
        publish(results.find_malformed_records(records), quarantine)
    return results.measures(records)


def record_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each result record's event-to-write latency; null if its time can't be parsed."""
    columns = ["seq", "run_id", "record_time", "event_time", "latency_ms"]
    return _read_latencies(spark, data_dir).select(*columns)


def latency_report(
    spark: SparkSession, data_dir: str, *, topic: str | None = None
) -> DataFrame:
    """Summarize end-to-end latency over the whole result topic.

    Reads the topic's dump by default, or the topic itself if given its ``kafka://`` address.
    """
    if topic:
        return runs.summarize_latency(
            results.with_latency(Topic.parse(topic).read(spark))
        )
    return runs.summarize_latency(_read_latencies(spark, data_dir))


def latency_percentiles_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per job and day, and per job over all days."""
    return runs.summarize_latency_by_job(
        _read_latencies(spark, data_dir), _read_events(spark, data_dir)
    )


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input records per second for every logged run."""
    return runs.compute_throughput(_read_events(spark, data_dir))


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration and input rate of each micro-batch in every run, and flag stalls."""
    return runs.build_batch_timeline(_read_events(spark, data_dir))


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's throughput with its exact latency statistics."""
    return runs.build_scorecards(
        _read_events(spark, data_dir), _read_latencies(spark, data_dir)
    )


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose throughput fell well below that of the same job's previous ten runs."""
    return runs.detect_regressions(_read_events(spark, data_dir))


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each job's fixed and per-row batch cost to predict its sustainable load."""
    return runs.fit_batch_costs(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def _read_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.with_latency(read_table(spark, data_dir, "output_feed"))

"""Throughput and latency metrics for streaming runs, derived from their event logs and results.

``events`` are rows of the run log. ``latencies`` is the output of ``results.with_latency``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    median,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    zeroifnull,
)

from lanewatch.functions.times import millis_between, utc_date
from lanewatch.plans import ordered
from lanewatch.plans.reuse import prepare_for_reuse
from lanewatch.plans.slices import find_cuts

STARTED = "started"
PROGRESS = "progress"
TERMINATED = "terminated"
UNKNOWN_JOB = "unknown"
ALL_DAYS = "all"

_PERCENTILES = (50, 95, 99)


def summarize_latency(latencies: DataFrame, accuracy: int = 50_000) -> DataFrame:
    """Return one row of latency statistics; percentiles have relative error ``1 / accuracy``."""
    return latencies.agg(
        F.min("latency_ms").alias("latency_min"),
        avg("latency_ms").alias("latency_avg"),
        *_approximate_percentiles((95, 99), accuracy),
        F.max("latency_ms").alias("latency_max"),
        count("latency_ms").alias("num_records"),
    )


def summarize_latency_by_job(
    latencies: DataFrame, events: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate latency percentiles per job, by UTC day and across all days."""
    return (
        latencies.filter("latency_ms IS NOT NULL")
        .select(
            "run_id", utc_date("record_time").cast("string").alias("day"), "latency_ms"
        )
        .join(resolve_job_names(events), "run_id", "left")
        .fillna({"job_name": UNKNOWN_JOB})
        .withColumn("period", explode(array("day", lit(ALL_DAYS))))
        .groupBy("job_name", "period")
        .agg(
            count("*").alias("num_records"),
            *_approximate_percentiles(_PERCENTILES, accuracy),
        )
    )


def resolve_job_names(events: DataFrame) -> DataFrame:
    """Return the job name of each run that has one, taking the minimum if its events conflict."""
    named_events = events.filter("job_name IS NOT NULL")
    return named_events.groupBy("run_id").agg(F.min("job_name").alias("job_name"))


def compute_throughput(events: DataFrame) -> DataFrame:
    """Compute input rows, wall-clock time and records per second per run, ignoring duplicates."""
    return (
        events.distinct()
        .groupBy("run_id")
        .agg(
            F.min("job_name").alias("job_name"),
            F.min(_value_for_event_kind(STARTED, "event_time")).alias("started_at"),
            F.max(_value_for_event_kind(TERMINATED, "event_time")).alias("ended_at"),
            zeroifnull(F.sum(_value_for_event_kind(PROGRESS, "num_input_rows"))).alias(
                "input_rows"
            ),
        )
        .withColumn("elapsed_ms", millis_between("started_at", "ended_at"))
        .withColumn(
            "records_per_second",
            expr("if(elapsed_ms > 0, input_rows * 1000BD div elapsed_ms, NULL)"),
        )
    )


def build_batch_timeline(events: DataFrame, stall_factor: float = 3.0) -> DataFrame:
    """Return each batch's size, duration and processing rate.

    A batch is ``stalled`` if it takes more than ``stall_factor`` times its run's median duration.
    """
    batches = (
        events.filter(col("event_kind") == PROGRESS)
        .distinct()
        .groupBy("run_id", col("event_time").alias("batch_time"))
        .agg(F.sum("num_input_rows").alias("input_rows"))
    )
    cuts = find_cuts(events, ["run_id"], ["event_time"]).by("batch_time")
    batches = prepare_for_reuse(
        ordered.scan(
            batches,
            ["run_id"],
            ["batch_time"],
            cuts,
            backwards=True,
            next_time=ordered.previous("batch_time"),
            later_rows=ordered.total("input_rows").before(),
        ).withColumn("batch_ms", millis_between("batch_time", "next_time")),
        "run_id",
        balanced=not cuts,
    )
    # The exact median keeps one counter per distinct duration. Durations sum to the length of the
    # run, so even a year-long run has at most about 250,000 distinct values.
    run_stats = batches.groupBy("run_id").agg(
        median("batch_ms").alias("median_ms"), F.sum("input_rows").alias("run_rows")
    )
    return batches.join(run_stats, "run_id").selectExpr(
        "run_id",
        "batch_time",
        "input_rows",
        "zeroifnull(run_rows) - zeroifnull(later_rows) AS rows_so_far",
        "batch_ms",
        "try_divide(input_rows * 1000D, batch_ms) AS rows_per_second",
        f"coalesce(batch_ms > {stall_factor}D * median_ms, false) AS stalled",
    )


def build_scorecards(events: DataFrame, latencies: DataFrame) -> DataFrame:
    """Return each run's throughput and exact latency percentiles.

    Latencies are first counted per distinct value. A percentile is then the first value whose
    cumulative count reaches its rank, which avoids collecting a run's latencies in a single task.
    """
    cuts = find_cuts(latencies, ["run_id"], ["latency_ms", "seq"]).by("latency_ms")
    histogram = prepare_for_reuse(
        latencies.filter("run_id IS NOT NULL")
        .groupBy("run_id", "latency_ms")
        .agg(count("*").alias("records"), count("latency_ms").alias("timed")),
        "run_id",
        balanced=not cuts,
    )
    totals = histogram.groupBy("run_id").agg(F.sum("timed").alias("num_records"))
    latency_stats = (
        ordered.scan(
            histogram, ["run_id"], ["latency_ms"], cuts, reached=ordered.total("timed")
        )
        .join(totals, "run_id")
        .groupBy("run_id")
        .agg(
            F.sum("records").alias("output_records"),
            F.sum("timed").alias("num_records"),
            *(
                expr(
                    f"min(latency_ms) FILTER (WHERE 100 * reached >= {percent} * num_records)"
                ).alias(f"latency_{percent}")
                for percent in _PERCENTILES
            ),
            expr(
                "try_divide(sum(double(latency_ms) * timed), sum(timed)) AS latency_avg"
            ),
            F.max("latency_ms").alias("latency_max"),
        )
    )
    return (
        compute_throughput(events)
        .select("run_id", "job_name", "input_rows", "records_per_second")
        .join(latency_stats, "run_id", "full")
        .fillna(0, ["output_records", "num_records"])
    )


def detect_regressions(
    events: DataFrame, lookback: int = 10, threshold: float = 0.75
) -> DataFrame:
    """Compare each run's throughput to the median of its job's previous ``lookback`` runs."""
    run_columns = ["run_id", "job_name", "started_at", "records_per_second"]
    numbered = ordered.scan(
        compute_throughput(events).select(*run_columns).dropna(),
        ["job_name"],
        ["started_at", "run_id"],
        find_cuts(events, ["job_name"], ["event_time", "run_id"]).by(
            "started_at", "run_id"
        ),
        number=ordered.total(lit(1)),
    )
    # Job names have low cardinality, so explode each run to its successors rather than using a
    # window partitioned by job.
    return (
        numbered.selectExpr(
            "*", f"explode(sequence(number, number + {lookback})) AS successor"
        )
        .groupBy("job_name", "successor")
        .agg(
            expr(
                f"any_value(struct({', '.join(run_columns)})) FILTER (WHERE number = successor) AS run"
            ),
            expr(
                "median(if(number < successor, records_per_second, NULL)) AS baseline"
            ),
        )
        .filter("run IS NOT NULL")
        .select("run.*", "baseline")
        .withColumn(
            "ratio", expr("if(baseline > 0, records_per_second / baseline, NULL)")
        )
        .withColumn("regressed", coalesce(col("ratio") < threshold, lit(False)))
    )


def fit_batch_costs(events: DataFrame) -> DataFrame:
    """Fit a linear regression of batch duration on size per job, excluding stalled batches."""
    size_varies = F.min("input_rows") < F.max("input_rows")
    size_and_duration_vary = size_varies & (F.min("batch_ms") < F.max("batch_ms"))
    return (
        build_batch_timeline(events)
        .filter("input_rows IS NOT NULL AND batch_ms IS NOT NULL AND NOT stalled")
        .join(resolve_job_names(events), "run_id")
        .groupBy("job_name")
        .agg(
            count("*").alias("batches"),
            when(size_varies, regr_intercept("batch_ms", "input_rows")).alias(
                "fixed_ms"
            ),
            when(size_varies, regr_slope("batch_ms", "input_rows")).alias("ms_per_row"),
            when(size_and_duration_vary, regr_r2("batch_ms", "input_rows")).alias(
                "r_squared"
            ),
        )
    )


def _value_for_event_kind(kind: str, column: str) -> Column:
    return when(col("event_kind") == kind, col(column))


def _approximate_percentiles(percents: tuple[int, ...], accuracy: int) -> list[Column]:
    values = percentile_approx(
        "latency_ms", [percent / 100 for percent in percents], accuracy
    )
    return [values[i].alias(f"latency_{percent}") for i, percent in enumerate(percents)]

"""Incremental tables, maintained by upserting successive loads of feed records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, struct, when

from lanewatch.operators import damage, decode
from lanewatch.properties import (
    EVENT_ORDER,
    HERO_KEYS,
    PROPERTY_COLUMNS,
    PROPERTY_TYPES,
)
from lanewatch.sources.commits import CommitLog, KeyedTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalTableSpec:
    """Specification for aggregating a feed into a table with one row per key.

    ``summarize`` aggregates raw records into table rows, ``merge`` combines rows with the same key,
    and ``present`` drops the metadata that is stored only for merging.
    """

    schema: str
    keys: Sequence[str]
    summarize: Transform
    merge: Transform
    present: Transform = lambda rows: rows

    def apply(self, load: DataFrame, path: str) -> None:
        """Merge the raw records in ``load`` into the table at ``path``.

        Loads must arrive in ``seq`` order. The table tracks the ``seq`` ranges it has ingested and
        skips records within them, so repeated or overlapping loads are never double-counted.
        Raises ``ValueError`` if a load has records before or between those ranges.
        """
        spark, seq = load.sparkSession, col("seq")
        table = KeyedTable(spark, path, self.keys)
        range_log = CommitLog(spark, path, "from")
        high_watermark = table.last_load()
        is_new = lit(True) if high_watermark is None else seq > high_watermark
        min_seq, min_new_seq, max_seq = load.agg(
            F.min(seq), F.min(when(is_new, seq)), F.max(seq)
        ).first()
        if min_seq != min_new_seq:
            range_ends = [
                end for end in range_log.numbers() if min_seq <= end <= high_watermark
            ]
            is_ingested = " OR ".join(
                f"seq BETWEEN {range_log.read_note(e)} AND {e}" for e in range_ends
            )
            if (
                not load.filter(~is_new)
                .filter(f"NOT ({is_ingested or 'true'})")
                .isEmpty()
            ):
                raise ValueError(
                    f"the table at {path} has moved past records that it never saw"
                )
        if min_new_seq is not None:
            range_log.write_note(min_new_seq, max_seq)
            table.upsert(self.summarize(load.filter(is_new)), max_seq, self.merge)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` as of its last completed load."""
        return self.present(KeyedTable(spark, path, self.keys).read(self.schema))


def split_into_loads(feed: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a recorded feed into ``num_loads`` loads of roughly equal size, in ``seq`` order."""
    seq = col("seq")
    min_seq = feed.agg(F.min("seq")).first()[0]
    if min_seq is None or num_loads < 2:
        return [feed]
    # Use offsets because percentiles are computed in doubles, which lose precision for large seq.
    seq_offset = seq.cast("decimal(20)") - min_seq
    quantiles = [i / num_loads for i in range(1, num_loads)]
    offsets = feed.agg(
        percentile_approx(seq_offset, quantiles, 100 * num_loads)
    ).first()[0]
    range_ends = [min_seq + int(offset) for offset in offsets]
    lower_filters = [lit(True), *(seq > end for end in range_ends)]
    upper_filters = [*(seq <= end for end in range_ends), lit(True)]
    return [
        feed.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _summarize_heroes(records: DataFrame) -> DataFrame:
    """Aggregate hero state, versioning values by event time and seq so the max is the latest."""
    version_columns = ", ".join(EVENT_ORDER)
    # Among messages that set the same properties only the latest matters, and it is cheap to find.
    latest_messages = (
        decode.hero_messages(records)
        .groupBy(*HERO_KEYS, "carried")
        .agg(
            F.max(struct(*EVENT_ORDER, *PROPERTY_COLUMNS)).alias("last"),
            count("*").alias("messages"),
        )
        .select(*HERO_KEYS, "last.*", "messages")
    )
    versioned = latest_messages.selectExpr(
        *HERO_KEYS,
        *(
            f"if({name} IS NULL, NULL, struct({version_columns}, {name} AS value)) AS {name}"
            for name in PROPERTY_COLUMNS
        ),
        f"struct({version_columns}) AS last_message",
        "messages",
    )
    return _merge_heroes(versioned)


def _merge_heroes(rows: DataFrame) -> DataFrame:
    latest = (
        expr(f"max({name}) AS {name}") for name in (*PROPERTY_COLUMNS, "last_message")
    )
    return rows.groupBy(*HERO_KEYS).agg(*latest, F.sum("messages").alias("messages"))


def _finalize_heroes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *HERO_KEYS,
        *(f"{name}.value AS {name}" for name in PROPERTY_COLUMNS),
        "last_message.seq AS last_seq",
        "last_message.event_time AS last_time",
        "messages",
    )


def _summarize_windows(records: DataFrame) -> DataFrame:
    return damage.aggregate_sliding_damage(
        damage.hero_hits(decode.combat_events(records))
    )


def _merge_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "game", "attacker").agg(
        F.sum("hits").alias("hits"),
        F.sum("damage_total").alias("damage_total"),
        F.max("event_time").alias("event_time"),
    )


_VERSION_FIELDS = "event_time: timestamp, seq: bigint"
_VERSIONED_PROPERTY_FIELDS = [
    f"{name} struct<{_VERSION_FIELDS}, value: {data_type}>"
    for name, data_type in PROPERTY_TYPES.items()
]

HERO_STATES = IncrementalTableSpec(
    schema=f"game bigint, name string, {', '.join(_VERSIONED_PROPERTY_FIELDS)}, "
    f"last_message struct<{_VERSION_FIELDS}>, messages bigint",
    keys=HERO_KEYS,
    summarize=_summarize_heroes,
    merge=_merge_heroes,
    present=_finalize_heroes,
)
DAMAGE_WINDOWS = IncrementalTableSpec(
    schema="window_start timestamp, window_end timestamp, game bigint, attacker string, "
    "hits bigint, damage_total double, event_time timestamp",
    keys=("window_start", "game", "attacker"),
    summarize=_summarize_windows,
    merge=_merge_windows,
)

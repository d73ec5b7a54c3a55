"""Streaming job definitions: input feeds, query plan, parameters and outputs."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanewatch.functions.times import MINUTE
from lanewatch.sources.replay import Order
from lanewatch.streaming.sinks import FanOutSink, Sink, open_sink, sub_location

FORGET_AFTER = "forget_after"


@dataclass(frozen=True)
class Output:
    """A job output: the rows matching the SQL predicate ``where``, projected to ``schema``."""

    name: str
    schema: str
    # Upsert keys. If set, a new row replaces the existing row with the same key values.
    keys: tuple[str, ...] = ()
    # Whether a directory sink writes JSON records, like a topic sink, instead of typed rows.
    as_records: bool = False
    # The column summed to summarize this output in a report.
    measure: str | None = None
    where: str = "true"

    def view(self, df: DataFrame) -> DataFrame:
        """Apply this output's filter and projection to ``df``."""
        return df.filter(self.where).select(*StructType.fromDDL(self.schema).names)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition, independent of its sources and sinks.

    ``build`` either takes a ``batch`` and runs once per micro-batch, or takes one streaming
    DataFrame per feed and returns a stream. Its keyword-only arguments are the job's parameters.
    """

    name: str
    feeds: tuple[str, ...]
    build: Callable[..., DataFrame]
    outputs: tuple[Output, ...]
    # The order in which recordings are replayed for this job.
    order: Order = Order.EVENT_TIME
    # Whether rows still waiting for late data are flushed at the end of a recording.
    flushes: bool = False
    # Whether a per-batch job keeps hero properties in state between micro-batches.
    carries_heroes: bool = True
    chosen: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The DDL schema of the job's first output."""
        return self.outputs[0].schema

    @property
    def runs_per_batch(self) -> bool:
        """Whether ``build`` takes a batch."""
        return "batch" in inspect.signature(self.build).parameters

    @property
    def parameters(self) -> dict[str, object]:
        """Effective parameter values, including the ``forget_after`` TTL for jobs with hero state."""
        state_defaults = (
            {FORGET_AFTER: None} if self.runs_per_batch and self.carries_heroes else {}
        )
        return {**(self.build.__kwdefaults__ or {}), **state_defaults, **self.chosen}

    @property
    def close_after(self) -> timedelta | None:
        """Offset of the end-of-replay sentinel from the latest record, if the job flushes."""
        return self.parameters["lateness"] + MINUTE if self.flushes else None

    def with_parameters(self, **values: object) -> "StreamJob":
        """Return a copy with the given parameter overrides. Durations may be given in seconds."""
        current = self.parameters
        if unknown := sorted(set(values) - set(current)):
            supported = ", ".join(current) or "none"
            raise ValueError(
                f"unknown parameter {unknown[0]!r}; {self.name} has {supported}"
            )
        overrides = {
            name: _coerce_parameter(current[name], name, value)
            for name, value in values.items()
        }
        return replace(self, chosen={**self.chosen, **overrides})

    def sinks_at(self, location: str, as_records: bool = False) -> dict[Output, Sink]:
        """Open a sink per output, at ``location`` or at sub-locations if there are several."""
        return {
            output: open_sink(
                (
                    sub_location(location, output.name)
                    if len(self.outputs) > 1
                    else location
                ),
                output.keys,
                as_records or output.as_records,
            )
            for output in self.outputs
        }

    def sink_at(self, location: str, as_records: bool = False) -> Sink:
        """Return the sinks from :meth:`sinks_at` as one sink, fanning out if there are several."""
        sinks = self.sinks_at(location, as_records)
        routes = [(output.view, sink) for output, sink in sinks.items()]
        return FanOutSink(routes) if len(routes) > 1 else routes[0][1]

    def presented(self, df: DataFrame) -> DataFrame:
        """Prepare the result of ``build`` for the sink. Fan-out sinks apply their own views."""
        return df if len(self.outputs) > 1 else self.outputs[0].view(df)


def _coerce_parameter(current: object, name: str, value: object) -> object:
    if isinstance(current, int):
        return int(value)
    if value is None and name == FORGET_AFTER:
        return None
    duration = (
        value if isinstance(value, timedelta) else timedelta(seconds=float(value))
    )
    if duration < timedelta():
        raise ValueError(f"{name} must not be negative")
    return duration

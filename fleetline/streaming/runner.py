"""Starting a job against a sink and reading its progress."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Trigger interval of a long-running job: offsets and state are committed
# to the checkpoint at every trigger.
DEFAULT_INTERVAL = "10 seconds"


class Sink(Protocol):
    """Takes micro-batches; the same batch may come again after a failure."""

    def write(self, batch: DataFrame, batch_id: int) -> None: ...


@dataclass
class RunReport:
    batches: int
    input_rows: int
    dropped_by_watermark: int


def start(result: DataFrame, sink: Sink, checkpoint: str, output_mode: str,
          available_now: bool = True, interval: str = DEFAULT_INTERVAL, name: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``result`` writing through ``sink``.  ``available_now`` processes
    what the source holds and stops; otherwise the job runs with a
    processing-time trigger of ``interval``.

    ``state_partitions`` sets how many partitions hold the job's state (and
    its shuffles).  It is fixed by the first run of a checkpoint, so size it
    for the state the job will keep; the session's own setting is restored
    once the query has started (a query copies the session settings when it
    starts)."""
    spark = result.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        writer = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                        .foreachBatch(sink.write))
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_until_done(result: DataFrame, sink: Sink, checkpoint: str, output_mode: str,
                   state_partitions: int | None = None) -> RunReport:
    """Process everything available, wait for the end and report progress.
    The query keeps only its latest progress entries, so they are gathered
    while it runs and the report covers every batch."""
    query = start(result, sink, checkpoint, output_mode, available_now=True, state_partitions=state_partitions)
    seen = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        seen.update({p["batchId"]: p for p in query.recentProgress})
    if query.exception():
        raise query.exception()
    progress = list(seen.values())
    dropped = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return RunReport(len(progress), sum(int(p.get("numInputRows", 0) or 0) for p in progress), dropped)

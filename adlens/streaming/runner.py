"""Running streaming queries: checkpointed, restartable, exactly-once into Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.sources.keyed_store import ChangeLog


def start(writer, checkpoint: str, once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a query with its progress and state kept in ``checkpoint``.

    ``once`` processes everything available and stops (a scheduled run);
    otherwise the query keeps running, triggered every ``interval``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a run started with ``once`` has processed everything, re-raising a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def changes_to_table(stream: DataFrame, table: ChangeLog, checkpoint: str, once: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Publish the updated rows of a stateful aggregation as per-batch change sets of ``table``.

    Rows carry running totals, so a retried batch only repeats identical rows.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, once, interval)


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str, once: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder; the file sink's log makes each batch land once."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    return start(writer, checkpoint, once, interval)


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   once: bool = True, interval: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").foreachBatch(handler)
    return start(writer, checkpoint, once, interval)

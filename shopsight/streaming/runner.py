"""Running streaming queries and keeping serving tables in step with them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsight.sources.serving import ServingTable


def snapshot_writer(tables: Sequence[ServingTable]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that replaces each table with the batch.

    Meant for ``complete`` output mode, where every micro-batch carries the
    whole result, so replaying a batch after a failure rewrites the same
    snapshot.  (In ``update`` mode the batch holds only changed keys, and a
    replace would lose the others.)
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if len(tables) > 1:
            batch = batch.persist()
        for table in tables:
            table.replace(batch)
        if len(tables) > 1:
            batch.unpersist()
    return write


def start_snapshot_query(result: DataFrame, tables: Sequence[ServingTable], checkpoint: str,
                         name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Starts a complete-mode query that keeps ``tables`` equal to ``result``."""
    writer = (result.writeStream.outputMode("complete")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(snapshot_writer(tables)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_console_query(result: DataFrame, checkpoint: str, output_mode: str = "complete",
                        rows: int = 20) -> StreamingQuery:
    """Prints the current result on each trigger, for watching a stream by eye."""
    return (result.writeStream.outputMode(output_mode).format("console")
                  .option("checkpointLocation", checkpoint).option("numRows", str(rows))
                  .option("truncate", "false").start())


def run_to_end(queries: Sequence[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Waits for ``availableNow`` queries to finish, however long they take; raises if one fails.

    A caller may set a limit, after which a query is stopped and ``TimeoutError`` raised.
    """
    for q in queries:
        if timeout_seconds is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_seconds):
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in time")
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

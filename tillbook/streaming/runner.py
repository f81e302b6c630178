"""Run streaming queries with exactly-once writes to warehouse tables.

On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Each table
records the last batch ID it committed for each stream, so completed writes are skipped and the
remaining ones are applied.

No stream sets a watermark, because rows arriving months late must still be counted. State
therefore grows with the history. It is kept in tables, which unlike Spark's state store
are not tied to a partition count, can be read by month, and can be shared with batch jobs.
"""

import json
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.schemas import SALES
from tillbook.sources.folders import Folder
from tillbook.sources.tables import Batch, Table, WriteConflictError
from tillbook.sources.warehouse import PENDING_CORRECTIONS, Warehouse

# Every batch adds files, so each stream periodically compacts its tables.
BATCHES_PER_COMPACTION = 200


def start_stream(
    warehouse: Warehouse,
    name: str,
    target: Table,
    rows: DataFrame,
    apply_batch: Callable[[DataFrame, Batch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``target`` by calling ``apply_batch`` on each micro-batch of ``rows``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the stream processes all
    available data and stops, which suits scheduled jobs. Either way, it resumes from the
    checkpoint for ``name``, or starts over if the target has been reloaded since the last run. If
    the checkpoint has been lost, it fails rather than skip or duplicate rows.
    """
    checkpoint = Folder(warehouse.spark, target.stream_checkpoint(name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            name, batch_id, json.loads(checkpoint.read_text("metadata"))["id"]
        )
        # Fail fast: this lookup raises on a lost checkpoint before any table is modified.
        _find_tables_with_batch(warehouse, batch)
        apply_batch(batch_df, batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table_name in _find_tables_with_batch(warehouse, batch):
                # If another stream is writing concurrently, defer to the next compaction.
                with suppress(WriteConflictError, FileExistsError):
                    warehouse.table(
                        SALES if table_name == PENDING_CORRECTIONS else table_name
                    ).compact()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.option("checkpointLocation", checkpoint.location)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def _find_tables_with_batch(warehouse: Warehouse, batch: Batch) -> list[str]:
    return [
        name
        for name in warehouse.table_names()
        if warehouse.table(name).has_taken(batch)
    ]

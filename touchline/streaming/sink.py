"""A ``foreachBatch`` sink that writes a stream to a warehouse, with one run per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.run import Run, start_run
from touchline.storage.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Run, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a job's streaming query from its checkpoint in the warehouse.

    The query stops after processing all available files, unless ``every`` sets a trigger interval such as
    ``"10 minutes"``. Spark may replay the last batch on restart, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with start_run(warehouse, job_name) as run:
            run.log("batch_started", batch_id=batch_id)
            write_batch(run, batch_df)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.root.path(f"_checkpoints/{job_name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )

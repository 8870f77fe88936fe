"""Streaming version of the daily job: load each incoming file once and update the marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.daily import load_and_build
from touchline.plans.load import LoadOptions
from touchline.plans.run import Run, Status
from touchline.storage.warehouse import Warehouse
from touchline.streaming.sink import start_stream


def start_loading(
    warehouse: Warehouse,
    responses: DataFrame,
    plan_codes: DataFrame,
    quarantine: bool = True,
    track_changes: tuple[str, ...] = (),
    every: str | None = None,
    report_status: Callable[[Status], None] | None = None,
) -> StreamingQuery:
    """Start a query that updates the raw tables and marts from a stream of responses.

    A squad may arrive before or after its members' details, and standings may arrive before the list
    that provides their competition ID. Records with unresolved dependencies are stored in the warehouse
    for a later batch. ``report_status`` is called with the status of each batch.
    """
    options = LoadOptions(track_changes=track_changes, carry_over=True)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        load_and_build(run, batch_df, plan_codes, options, quarantine)
        if report_status:
            report_status(run.status)

    return start_stream(warehouse, "stream_load", responses, write_batch, every=every)

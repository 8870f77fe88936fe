"""Run context for jobs that write to a warehouse: writer lease, logging and exit status."""

import json
import logging
import re
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from enum import IntEnum
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.files import TextFile
from touchline.operators.frames import derive
from touchline.scratch import Scratch, generate_unique_name
from touchline.storage.lease import exclusive
from touchline.storage.table import Table
from touchline.storage.warehouse import Warehouse

Item = TypeVar("Item")
Result = TypeVar("Result")

_logger = logging.getLogger("touchline")

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 2**24


class Status(IntEnum):
    """Final status of a run. The value is the CLI exit code."""

    CLEAN = 0
    INCOMPLETE = 1
    FATAL = 2


class Run:
    """Job context holding the warehouse, scratch space and run log. Create one with :func:`start_run`."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        run_id: str,
        scratch: Scratch,
        log_file: TextFile,
    ):
        self.id = run_id
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.job = job
        self.scratch = scratch
        self.status = Status.CLEAN
        self._log_file = log_file
        self._guard = threading.Lock()

    def table(self, name: str) -> Table:
        return self.warehouse.table(name)

    def journal(self, name: str, df: DataFrame, load_id: int | None = None) -> int:
        """Append rows to an audit table, tagged with a load id. Returns the number of rows appended."""
        return self.table(name).append(
            derive(df, _load_id=f"{load_id or self.warehouse.next_load_id()}L")
        )

    def log(self, event: str, level: int = logging.INFO, **details: object) -> None:
        """Write one JSON line to both the run's log file and the Python logger."""
        header = {
            "timestamp": datetime.now(UTC).isoformat(),
            "level": logging.getLevelName(level),
            "job": self.job,
        }
        line = json.dumps({**header, "event": event, **details}, default=str)
        _logger.log(level, line)
        with self._guard:
            self._log_file.write(line + "\n")

    def warn(self, event: str, **details: object) -> None:
        """Log a warning about skipped or withheld data and mark the run incomplete without stopping it."""
        self.status = max(self.status, Status.INCOMPLETE)
        self.log(event, logging.WARNING, **details)

    def for_each(
        self, items: Iterable[Item], func: Callable[[Item], Result]
    ) -> dict[Item, Result]:
        """Run Spark jobs for independent tables concurrently, so that small jobs use idle cores.

        If any fail, the others still finish before the first error is raised.
        """
        items = list(items)
        with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(func), item)
                for item in items
            ]
        return {item: future.result() for item, future in zip(items, futures)}


@contextmanager
def start_run(
    warehouse: Warehouse,
    job: str,
    wait_seconds: float = 7200.0,
    lease_seconds: float = 120.0,
) -> Iterator[Run]:
    """Open the run log, wait for the writer lease, and complete any interrupted table rewrites.

    Any error, including loss of the lease, ends the run: it is logged as fatal and re-raised.
    """
    run_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{generate_unique_name(job)}"
    with warehouse.root.create(f"_logs/{run_id}.jsonl") as log_file, Scratch(
        warehouse.spark
    ) as scratch:
        run = Run(warehouse, job, run_id, scratch, log_file)
        run.log("run_started")
        try:
            with _hold_writer_lease(
                run, wait_seconds, lease_seconds
            ), _limit_split_size(run.spark):
                for name in warehouse.take_over():
                    run.log("rewrite_finished", table=name)
                yield run
        except BaseException as error:
            warehouse.detach()
            run.status = Status.FATAL
            run.log(
                "run_failed", logging.ERROR, error=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            run.log("run_ended", status=int(run.status))


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so tasks can sort in memory, where rows take over 10x their on-disk size."""
    original_value = spark.conf.get(_SPLIT_SETTING)
    number, unit = re.match(r"(\d+)([kmgtp]?)", original_value.strip().lower()).groups()
    is_too_large = int(number) * 1024 ** "bkmgtp".index(unit or "b") > _SPLIT_BYTES
    if is_too_large:
        spark.conf.set(_SPLIT_SETTING, _SPLIT_BYTES)
    try:
        yield
    finally:
        if is_too_large:
            spark.conf.set(_SPLIT_SETTING, original_value)


@contextmanager
def _hold_writer_lease(
    run: Run, wait_seconds: float, lease_seconds: float
) -> Iterator[None]:
    """Hold the writer lease. Every write checks it first, and losing it cancels the run's active Spark jobs."""
    sc = run.spark.sparkContext
    warehouse = run.warehouse
    with exclusive(
        warehouse.root,
        wait_seconds,
        lease_seconds,
        lambda: sc.cancelJobsWithTag(run.id),
    ) as lease:
        warehouse.lease = lease
        sc.addJobTag(run.id)
        try:
            yield
        finally:
            sc.removeJobTag(run.id)
            warehouse.lease = None

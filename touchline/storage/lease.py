"""A single-writer lease that prevents concurrent runs from appending duplicate rows."""

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from touchline.files import HadoopDirectory
from touchline.scratch import generate_unique_name


class WarehouseBusy(RuntimeError):
    """Raised on timeout while waiting for another run to release the warehouse lease."""


class LeaseLost(RuntimeError):
    """Raised when the lease was not renewed in time, so another run may be writing."""


class Lease:
    """An exclusive write lease. It expires permanently if not renewed within ``ttl_seconds``."""

    def __init__(self, renewed_at: float, ttl_seconds: float):
        self._valid_seconds = ttl_seconds
        self._ends_at = renewed_at + ttl_seconds

    def is_held(self) -> bool:
        return time.monotonic() < self._ends_at

    def check(self) -> None:
        if not self.is_held():
            raise LeaseLost(
                "The lease on the warehouse has run out. Start the job again."
            )

    def renew(self, send_heartbeat: Callable[[], None]) -> None:
        """Attempt one renewal. Failures are only logged, since the next attempt may succeed before expiry."""
        started_at = time.monotonic()
        try:
            send_heartbeat()
        except Exception as error:
            logging.getLogger("touchline").warning(
                "Could not renew the lease: %s", error
            )
        else:
            if self.is_held():
                self._ends_at = started_at + self._valid_seconds


@contextmanager
def exclusive(
    root: HadoopDirectory,
    wait_seconds: float,
    expiry_seconds: float = 120.0,
    on_loss: Callable[[], None] = lambda: None,
) -> Iterator[Lease]:
    """Acquire the lease on ``root`` and hold it for the duration of the ``with`` block.

    Each run writes its own lease file and proceeds only if it then finds no other unexpired one, so
    at least one of two concurrent runs detects the other. A heartbeat refreshes the holder's file.
    A killed run's file expires and is ignored. If renewals keep failing, the holder loses the lease
    before its file expires, and ``on_loss`` is called to cancel in-flight work.
    """
    lease_id = generate_unique_name("lease")
    lease_file = f"_leases/{lease_id}"
    deadline = time.monotonic() + wait_seconds
    while True:
        lease = Lease(time.monotonic(), 0.75 * expiry_seconds)
        root.write(lease_file, "")
        heartbeat_times = root.modified_times("_leases")
        now = heartbeat_times.pop(lease_id)
        if all(
            now - renewed_at > expiry_seconds for renewed_at in heartbeat_times.values()
        ):
            break
        root.discard(lease_file)
        if time.monotonic() >= deadline:
            raise WarehouseBusy(f"Another run is writing to {root.location}.")
        time.sleep(random.uniform(0.2, 2.0))

    stop_event = threading.Event()

    def run_heartbeat() -> None:
        while not stop_event.wait(expiry_seconds / 10):
            if not lease.is_held():
                return on_loss()
            lease.renew(lambda: root.write(lease_file, ""))

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield lease
        lease.check()
    finally:
        stop_event.set()
        heartbeat_thread.join()
        root.discard(lease_file)

"""A warehouse stored under one root directory, with tables registered in five catalog namespaces."""

import re
import threading
import time
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from touchline.files import HadoopDirectory
from touchline.functions.literals import LiteralValue, literal
from touchline.storage.layout import NAMESPACES, Layout
from touchline.storage.lease import Lease
from touchline.storage.state import StateStore
from touchline.storage.table import Table


class Warehouse:
    """Manage the tables, catalog namespaces and state of a warehouse.

    Tables are created on first use, so a missing table reads as empty. All persistent data is stored
    under ``root``, and tables missing from the session catalog are re-registered from there.
    Namespaces are named ``<name>_raw``, ``<name>_marts`` and so on, where ``name`` defaults to the
    name of the root directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.root = HadoopDirectory(spark, str(root))
        self.name = re.sub(
            r"[^a-z0-9_]", "_", (name or self.root.location.rpartition("/")[2]).lower()
        )
        self.lease: Lease | None = None
        self.state = StateStore(self.root, self._check_lease)
        saved_layout = self.state.get("layout")
        if saved_layout and "shards" not in saved_layout:
            raise ValueError(
                f"{self.root.location} has no shards. Import its raw tables into a new warehouse."
            )
        self.layout = Layout(**saved_layout) if saved_layout else layout or Layout()
        if layout and layout != self.layout:
            raise ValueError(
                f"{self.root.location} was written with {self.layout}, not {layout}."
            )
        self._specs = self.layout.tables()
        self._namespaces: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._last_load_id: int | None = None
        self._guard = threading.RLock()

    def table(self, name: str) -> Table:
        """Return a table by name, such as ``raw_matches`` or ``dim_teams``."""
        with self._guard:
            if name not in self._tables:
                spec = self._specs[name]
                table = Table(
                    self.spark,
                    self.root,
                    self.state,
                    self._database(spec.namespace),
                    name,
                    spec,
                )
                table.attach()
                self._tables[name] = table
            return self._tables[name]

    def exists(self) -> bool:
        """Return whether any run has written to this warehouse."""
        return self.state.get("layout") is not None

    def has(self, name: str) -> bool:
        """Return whether the table exists in storage."""
        return self.root.exists(f"{self._specs[name].namespace}/{name}")

    def read(self, name: str, /, **filters: LiteralValue) -> DataFrame:
        """Read a table's declared columns, optionally filtered by the column values in ``filters``.

        Filtering on a column that the layout partitions on, such as ``competition_id``, ``season_year``
        or ``partition_day``, enables partition pruning.
        """
        table = self.table(name)
        return table.scan(**filters).selectExpr(*table.spec.declared)

    def expose(self) -> None:
        """Register each existing table as a temporary view of its declared columns, under its unqualified name."""
        for name in filter(self.has, self._specs):
            self.spark.sql(self.table(name).view_text()).createOrReplaceTempView(name)

    def create_namespaces(self) -> None:
        for namespace in NAMESPACES:
            self._database(namespace)

    def next_load_id(self) -> int:
        """Allocate a strictly increasing load ID, using the current time in microseconds when possible.

        Appended rows are tagged with this ID. Incremental builds use it instead of ``_ingested_at``
        to find new rows, because a response can arrive long after it was fetched.
        """
        with self._guard:
            self._last_load_id = max(
                time.time_ns() // 1000, (self.state.get("load_id") or 0) + 1
            )
            self.state.set("load_id", self._last_load_id)
            return self._last_load_id

    def take_over(self) -> list[str]:
        """Sync state and finish pending writes after acquiring the lease. Return the recovered table names."""
        saved_layout = self.state.get("layout")
        if saved_layout is None:
            self.state.set("layout", asdict(self.layout))
        elif Layout(**saved_layout) != self.layout:
            raise ValueError(
                f"{self.root.location} was written with {Layout(**saved_layout)}, not {self.layout}."
            )
        if self.state.get("load_id") != self._last_load_id:
            self.detach()
        self.next_load_id()
        return [
            name
            for name in self.state.names("pending")
            if self.table(name).finish_pending()
        ]

    def detach(self) -> None:
        """Clear the cached table handles so that file listings are refreshed on next use."""
        with self._guard:
            self._tables.clear()

    def _check_lease(self) -> None:
        if self.lease:
            self.lease.check()

    def _database(self, namespace: str) -> str:
        database = f"{self.name}_{namespace}"
        location = self.root.path(namespace)
        if namespace not in self._namespaces:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {database} LOCATION {literal(location)}"
            )
            catalog_location = HadoopDirectory(
                self.spark,
                unquote(self.spark.catalog.getDatabase(database).locationUri),
            ).location
            if catalog_location != location:
                raise ValueError(
                    f"Namespace {database} belongs to {catalog_location}; give this warehouse another name."
                )
            self._namespaces.add(namespace)
        return database

"""Create the raw store, import exported raw tables, and compact small files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from touchline.models.lineage import RawSource
from touchline.models.staging import with_scope
from touchline.operators.frames import derive, summary_table
from touchline.plans.run import Run
from touchline.schemas import FACTS, RAW


def create_raw_store(run: Run) -> None:
    """Create the namespaces and the seven raw tables if they do not exist."""
    run.warehouse.create_namespaces()
    run.log("raw_store_ready", tables=[run.table(name).identifier for name in RAW])


def with_load_metadata(table_name: str, df: DataFrame, load_id: int) -> DataFrame:
    """Add the load id and scope columns to raw rows that already have a ``_response_id``."""
    return with_scope(
        table_name,
        df.selectExpr(*RAW[table_name], "_response_id", f"{load_id}L AS _load_id"),
    )


def append_exported(
    run: Run,
    table_name: str,
    df: DataFrame,
    load_id: int | None = None,
    gather: bool = True,
) -> int:
    """Append exported rows as a single load with a null ``_response_id``. Returns the number of rows appended."""
    exported_df = derive(df, _response_id="CAST(NULL AS bigint)")
    load_df = with_load_metadata(
        table_name, exported_df, load_id or run.warehouse.next_load_id()
    )
    return run.table(table_name).append(load_df, gather=gather)


def import_raw(
    run: Run, source: RawSource, tables: Iterable[str] = RAW
) -> dict[str, int]:
    """Import raw tables as is, including duplicates. Returns the number of rows added per table.

    Non-empty tables are skipped, so the import is idempotent. An interrupted import
    is rolled back and retried.
    """
    state = run.warehouse.state
    load_id = run.warehouse.next_load_id()

    def import_table(name: str) -> int:
        table = run.table(name)
        marker = f"importing/{name}"
        if interrupted_load_id := state.get(marker):
            table.delete(
                summary_table(run.spark, "_load_id bigint", [[interrupted_load_id]])
            )
        elif not table.is_empty():
            return 0
        state.set(marker, load_id)
        row_count = append_exported(
            run,
            name,
            source(name),
            load_id,
            gather=run.warehouse.layout.is_fine_grained,
        )
        state.clear(marker)
        return row_count

    row_counts = run.for_each(tables, import_table)
    run.log("raw_imported", rows=row_counts)
    return row_counts


def compact_tables(run: Run) -> dict[str, int]:
    """Compact small files from daily appends without changing data. Returns rewritten partition counts by table."""
    partition_counts = run.for_each(
        [*RAW, *FACTS], lambda name: run.table(name).compact()
    )
    run.log("tables_compacted", partitions=partition_counts)
    return partition_counts

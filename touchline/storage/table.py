"""Append, overwrite, merge and delete on a Parquet table in Spark's catalog.

Parquet tables have no MERGE or DELETE, so both rewrite the affected partitions. An overwrite is
not atomic and cannot read from its own target, so the new data is first staged and recorded as
pending. If the run fails after that point, the next run replays the overwrite.
"""

import random
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from touchline.files import HadoopDirectory
from touchline.functions.keys import text_array
from touchline.functions.literals import LiteralValue, literal, literal_list
from touchline.operators.frames import aggregate, union_all
from touchline.operators.joins import (
    excluding,
    semi_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from touchline.schemas import Schema, ddl, spark_type
from touchline.scratch import COMPRESSION, generate_unique_name
from touchline.storage.layout import SEASON, TableSpec
from touchline.storage.state import StateStore

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]


class HighWaterMark(NamedTuple):
    """Upper bounds on the load id and ``_ingested_at`` (as a string) of the rows in a raw partition."""

    load_id: int
    ingested_at: str


_HIGH_WATER_MARK_EXPRS = (
    "coalesce(max(_load_id), 0)",
    "coalesce(max(CAST(_ingested_at AS string)), '')",
)


class Table:
    """A warehouse table. Write to it only inside a run, which holds the lease."""

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopDirectory,
        state: StateStore,
        database: str,
        name: str,
        spec: TableSpec,
    ):
        self.name = name
        self.spec = spec
        self.published_as = f"{database}.{name}"
        # A partitioned mart is published as a view that hides internal columns and enables partition pruning.
        is_behind_view = spec.namespace == "marts" and spec.partition_by
        self.identifier = (
            f"{database}.stored_{name}" if is_behind_view else self.published_as
        )
        self._spark = spark
        self._root = root
        self._state = state
        self._folder = f"{spec.namespace}/{name}"
        self._stored = spec.declared | spec.bookkeeping
        self._levels = [column.name for column in spec.partition_by]

    @property
    def location(self) -> str:
        return self._root.path(self._folder)

    def attach(self) -> None:
        """Create the table in the catalog if it does not exist, and register any existing files."""
        has_files = not self._root.is_empty(self._folder)
        self._root.make_folder(self._folder)
        partition_ddl = ddl(
            {column.name: column.type for column in self.spec.partition_by}
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({ddl(self._stored)}) USING parquet "
            f"{f'PARTITIONED BY ({partition_ddl})' if partition_ddl else ''} LOCATION {literal(self.location)}"
        )
        if self.published_as != self.identifier:
            self._spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.published_as} AS {self.view_text()}"
            )
        if has_files:
            self._spark.catalog.refreshTable(self.identifier)
        if has_files and partition_ddl:
            self._spark.catalog.recoverPartitions(self.identifier)

    def view_text(self) -> str:
        """Build the view SQL, which selects the declared columns and lets filters on them prune partitions.

        Predicates relate each partition column to its source, so Spark can propagate equality filters.
        An in-range season is read from its partition column, so that any filter on it prunes.
        """

        def build_select(select_exprs: Iterable[str], *predicates: str) -> str:
            constraints = [
                f"{column.name} = {column.expression}"
                for column in self.spec.partition_by
                if column != SEASON
            ]
            return f"SELECT {', '.join(select_exprs)} FROM {self.identifier} WHERE {' AND '.join([*constraints, *predicates, 'true'])}"

        if (
            SEASON not in self.spec.partition_by
            or SEASON.source not in self.spec.declared
        ):
            return build_select(self.spec.declared)
        overrides = {SEASON.source: f"CAST({SEASON.name} AS bigint) AS {SEASON.source}"}
        projection = (overrides.get(name, name) for name in self.spec.declared)
        return f"{build_select(projection, f'{SEASON.name} != 0')} UNION ALL {build_select(self.spec.declared, f'{SEASON.name} = 0')}"

    def scan(self, /, **wanted: LiteralValue) -> DataFrame:
        """Read rows matching the ``wanted`` equality filters, including metadata and partition columns."""
        predicates = [
            f"{column} = {literal(value)}" for column, value in wanted.items()
        ]
        predicates += [
            f"{column.name} = {column.rule.format(literal(wanted[column.source]))}"
            for column in self.spec.partition_by
            if column.source in wanted
        ]
        df = self._spark.table(self.identifier)
        return df.where(" AND ".join(predicates)) if predicates else df

    def read(self) -> DataFrame:
        """Read only the declared columns."""
        return self.scan().selectExpr(*self.spec.declared)

    def scan_for(self, keys_df: DataFrame, /, **wanted: LiteralValue) -> DataFrame:
        """Scan only the partitions derived from the columns of ``keys_df``. The table is not read to find them."""
        partition_columns = [
            column
            for column in self.spec.partition_by
            if column.source in keys_df.columns
        ]
        if not partition_columns or self._root.is_empty(self._folder):
            return self.scan(**wanted)
        (partitions,) = keys_df.selectExpr(
            f"collect_set({text_array(column.expression for column in partition_columns)})"
        ).first()
        return self.scan(**wanted).where(
            _build_partition_filter(
                [column.name for column in partition_columns], partitions
            )
        )

    def scan_near(self, keys_df: DataFrame) -> DataFrame:
        """Scan only the partitions that may contain a row matching ``keys_df``.

        If the keys do not determine every partition column (an id alone, for example), only the key columns
        are scanned first. A join on the full rows then skips other partitions, such as past seasons.
        """
        if all(column.source in keys_df.columns for column in self.spec.partition_by):
            return self.scan_for(keys_df)
        return self.scan_partitions(self._touched(self._no_rows(), [keys_df]))

    def scan_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        return self.scan().where(_build_partition_filter(self._levels, partitions))

    def newest(self) -> dict[Partition, HighWaterMark]:
        """Return a raw table's high-water mark per partition, recomputed from the data after an interrupted write."""
        high_water_marks = self._noted()
        if high_water_marks is None:
            metadata_df = self.scan().selectExpr(
                "_load_id", "_ingested_at", f"{text_array(self._levels)} AS partition"
            )
            partition_stats = aggregate(
                metadata_df,
                ["partition"],
                **dict(zip(HighWaterMark._fields, _HIGH_WATER_MARK_EXPRS)),
            ).collect()
            high_water_marks = {
                tuple(partition): HighWaterMark(*max_values)
                for partition, *max_values in partition_stats
            }
            self._state.set(f"newest/{self.name}", list(high_water_marks.items()))
        return high_water_marks

    def last_load(self) -> int:
        """Return the id of the latest load that wrote to a raw table, or 0 if there is none."""
        return max((mark.load_id for mark in self.newest().values()), default=0)

    def is_empty(self) -> bool:
        return self._root.is_empty(self._folder) or self.scan().isEmpty()

    def append(self, df: DataFrame, gather: bool = True) -> int:
        """Append ``df`` and return its row count. Empty input adds no files to a partitioned table.

        With ``gather=False`` there is no shuffle, and each task writes a file to every partition for which
        it has rows. That suits large writes to few partitions.
        """
        return self._insert("INTO", self._gathered(df) if gather else df)

    def clear(self) -> None:
        if not self.is_empty():
            self._insert("OVERWRITE", self._no_rows())

    def replace(self, df: DataFrame, gather: bool = True) -> int:
        """Overwrite the table with ``df``, which may read from it, and return the row count. A failure loses no data."""
        if self._root.is_empty(self._folder):
            return self.append(df, gather=gather)
        return self._rewrite(self._gathered(df) if gather else df, None)

    def merge(self, df: DataFrame, *delete_key_dfs: DataFrame) -> int:
        """Delete existing rows matching any of ``delete_key_dfs``, insert ``df``, and return the inserted row count.

        For an upsert, pass the keys of ``df``. The inputs are read twice, so they should be materialized.
        Only partitions with deletes or inserts are rewritten; with no deletes, this is a plain append.
        Rows that the Bloom filters rule out as matches are copied without a shuffle.
        """
        partition_changes = (
            {}
            if self._root.is_empty(self._folder)
            else self._touched(df, delete_key_dfs)
        )
        if not any(change.lost for change in partition_changes.values()):
            return self.append(df)
        unmatched_df = self.scan_partitions(partition_changes).selectExpr(*self._stored)
        dfs_to_rebalance = [df.selectExpr(*self._stored)]
        for keys_df in delete_key_dfs:
            candidates_df, unmatched_df = split_by_bloom_filter(unmatched_df, keys_df)
            dfs_to_rebalance.append(reduce(excluding, delete_key_dfs, candidates_df))
        self._rewrite(
            unmatched_df.unionByName(self._gathered(union_all(dfs_to_rebalance))),
            list(partition_changes),
        )
        return sum(change.gained for change in partition_changes.values())

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df``."""
        self.merge(self._no_rows(), keys_df)

    def compact(self, small_files: int = 8, small_file_bytes: int = 2**23) -> int:
        """Compact partitions where appends and merges have left many small files. Return the number compacted."""
        files_df = self.scan().where(f"_metadata.file_size < {small_file_bytes}")
        files_df = files_df.selectExpr(
            f"{text_array(self._levels)} AS partition", "_metadata.file_path AS file"
        )
        file_counts_df = aggregate(
            files_df, ["partition"], files="count(DISTINCT file)"
        )
        partitions_to_compact = [
            tuple(row.partition)
            for row in file_counts_df.where(f"files >= {small_files}").collect()
        ]
        if partitions_to_compact:
            self._rewrite(
                self._gathered(self.scan_partitions(partitions_to_compact)),
                partitions_to_compact,
            )
        return len(partitions_to_compact)

    def finish_pending(self) -> bool:
        """Commit any staged rewrite and return whether one was pending."""
        pending = self._state.get(f"pending/{self.name}")
        if pending is None:
            return False
        staged_df = self._spark.read.schema(ddl(self._stored)).parquet(
            self._root.path(pending["rows"])
        )
        self._insert("OVERWRITE", staged_df, whole_table=pending["whole_table"])
        for partition in pending["emptied"]:
            self._empty(partition)
        self._state.clear(f"pending/{self.name}")
        return True

    def _touched(
        self, df: DataFrame, delete_key_dfs: Sequence[DataFrame]
    ) -> dict[Partition, Row]:
        """Count inserts (``gained``) and deletes (``lost``) per affected partition. The layout bounds the result size."""
        partition_expr = f"{text_array(self._levels)} AS partition"
        matched_dfs = (
            semi_join(bloom_prefilter(self.scan_for(keys_df), keys_df), keys_df)
            for keys_df in delete_key_dfs
        )
        deleted_dfs = (
            matched_df.selectExpr(partition_expr, "false AS is_new")
            for matched_df in matched_dfs
        )
        changes_df = union_all(
            [
                df.selectExpr(f"{self._partition} AS partition", "true AS is_new"),
                *deleted_dfs,
            ]
        )
        change_counts_df = aggregate(
            changes_df,
            ["partition"],
            gained="count_if(is_new)",
            lost="count_if(NOT is_new)",
        )
        return {
            tuple(change.partition): change for change in change_counts_df.collect()
        }

    @property
    def _partition(self) -> str:
        return text_array(column.expression for column in self.spec.partition_by)

    def _noted(self) -> dict[Partition, HighWaterMark] | None:
        saved_marks = (
            []
            if self._root.is_empty(self._folder)
            else self._state.get(f"newest/{self.name}")
        )
        return (
            None
            if saved_marks is None
            else {
                tuple(partition): HighWaterMark(*mark)
                for partition, mark in saved_marks
            }
        )

    def _rewrite(self, df: DataFrame, partitions: list[Partition] | None) -> int:
        """Stage ``df``, overwrite ``partitions`` (or the whole table if None) with it, and return the row count."""
        staging_dir = f"_staged/{generate_unique_name(self.name)}"
        observation = Observation()
        df = df.observe(
            observation,
            expr(f"collect_set({self._partition}) AS filled"),
            expr("count(*) AS rows"),
        )
        df.selectExpr(*_build_cast_exprs(self._stored)).write.parquet(
            self._root.path(staging_dir), compression=COMPRESSION
        )
        whole_table = partitions is None or not self._levels
        partitions_to_truncate = (
            []
            if whole_table
            else sorted(set(partitions) - set(map(tuple, observation.get["filled"])))
        )
        self._state.set(
            f"pending/{self.name}",
            {
                "rows": staging_dir,
                "whole_table": whole_table,
                "emptied": partitions_to_truncate,
            },
        )
        self.finish_pending()
        self._root.discard(staging_dir)
        return observation.get["rows"]

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *_build_cast_exprs(self._stored),
            *(
                f"CAST({column.expression} AS {column.type}) AS {column.name}"
                for column in self.spec.partition_by
            ),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a skewed one is split across tasks."""
        projected_df = self._placed(df)
        return (
            projected_df.hint("rebalance", *self._levels).drop(*self._levels)
            if self._levels
            else projected_df
        )

    def _insert(self, mode: str, df: DataFrame, whole_table: bool = True) -> int:
        df = self._placed(df)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self._levels, *self.spec.sort_by)
        # A unique attempt id prevents this write from committing task output left by a killed write.
        options = (
            f"'partitionOverwriteMode' = '{'static' if whole_table else 'dynamic'}', 'compression' = '{COMPRESSION}', "
            f"'mapreduce.job.application.attempt.id' = '{random.SystemRandom().randrange(1, 2**31)}'"
        )
        metric_exprs = ["count(*) AS rows"]
        observation = Observation()
        high_water_marks = self._noted() if self.spec.namespace == "raw" else None
        if high_water_marks is not None:
            metric_exprs.append(f"collect_set({text_array(self._levels)}) AS filled")
            metric_exprs.append(
                f"struct({', '.join(_HIGH_WATER_MARK_EXPRS)}) AS newest"
            )
            self._state.clear(f"newest/{self.name}")
        self._state.check_writer()
        df = df.observe(observation, *map(expr, metric_exprs))
        self._spark.sql(
            f"INSERT {mode} {self.identifier} WITH ({options}) TABLE {{rows}}", rows=df
        )
        if high_water_marks is not None:
            batch_mark = observation.get["newest"]
            for partition in map(tuple, observation.get["filled"]):
                high_water_marks[partition] = HighWaterMark(
                    *map(max, batch_mark, high_water_marks.get(partition, batch_mark))
                )
            self._state.set(f"newest/{self.name}", list(high_water_marks.items()))
        return observation.get["rows"]

    def _empty(self, partition: Partition) -> None:
        """Truncate a partition explicitly, since a dynamic overwrite skips partitions that receive no rows."""
        partition_spec = ", ".join(
            f"{column} = {literal(value)}"
            for column, value in zip(self._levels, partition)
        )
        self._spark.sql(
            f"INSERT OVERWRITE {self.identifier} PARTITION ({partition_spec}) TABLE {{rows}}",
            rows=self._no_rows(),
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {spark_type(declared_type)}) AS {name}"
            for name, declared_type in self._stored.items()
        )
        return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _build_partition_filter(
    partition_columns: Sequence[str], partitions: Iterable[Partition]
) -> str:
    in_list = ", ".join(f"array({literal_list(partition)})" for partition in partitions)
    return f"{text_array(partition_columns)} IN ({in_list})" if in_list else "false"


def _build_cast_exprs(schema: Schema) -> list[str]:
    return [
        f"CAST({name} AS {spark_type(declared_type)}) AS {name}"
        for name, declared_type in schema.items()
    ]

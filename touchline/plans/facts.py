"""Incremental fact table updates, whose cost scales with the changes in the raw table."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.models.lineage import Models, RawSource
from touchline.models.staging import SCORER_KEY, STANDING_KEY
from touchline.operators.frames import union_all
from touchline.operators.joins import semi_join
from touchline.plans.publish import merge_into, publish, get_watermark_name
from touchline.plans.run import Run
from touchline.schemas import SCOPE
from touchline.storage.table import HighWaterMark, Table


@dataclass(frozen=True)
class _FactSpec:
    """A fact table definition. ``unit`` is the recomputation grain: the columns shared by all raw versions of a row.

    New raw rows are upserted into the fact by ``key``. If the fact has no key, the whole unit is
    replaced, so that a goal retracted by the source is removed from its match's events.
    """

    name: str
    raw_table: str
    unit: tuple[str, ...]
    key: tuple[str, ...] = ()

    def build(self, raw_df: DataFrame) -> DataFrame:
        return Models(lambda _: raw_df)[self.name]


_FACTS = {
    fact.name: fact
    for fact in (
        _FactSpec("fct_matches", "raw_matches", ("match_id",)),
        _FactSpec("fct_standings", "raw_standings", (*SCOPE, "matchday"), STANDING_KEY),
        _FactSpec("fct_top_scorers", "raw_top_scorers", SCOPE, SCORER_KEY),
        _FactSpec("fct_match_events", "raw_matches", ("match_id",)),
    )
}


@dataclass(frozen=True)
class _Watermark:
    """A fact's build settings and incremental progress. ``clock`` names the raw table's watermark column."""

    clock: str
    quarantine: bool
    taken_until: str | None = None
    removals_until: int = 0

    def can_continue_as(self, other: "_Watermark") -> bool:
        return self.taken_until is not None and (self.clock, self.quarantine) == (
            other.clock,
            other.quarantine,
        )


@dataclass(frozen=True)
class _WarehouseRawTable:
    """A warehouse raw table. Per-partition high-water marks allow old partitions to be pruned."""

    table: Table
    clock = "_load_id"

    def all(self) -> DataFrame:
        return self.table.scan()

    def latest(self) -> str:
        return str(self.table.last_load())

    def after(self, watermark: str) -> DataFrame:
        return self._partitions(
            lambda high_water_mark: high_water_mark.load_id > int(watermark)
        )

    def ingested_since(self, timestamp: str) -> DataFrame:
        return self._partitions(
            lambda high_water_mark: high_water_mark.ingested_at >= timestamp
        )

    def _partitions(self, predicate: Callable[[HighWaterMark], bool]) -> DataFrame:
        return self.table.scan_partitions(
            key
            for key, high_water_mark in self.table.newest().items()
            if predicate(high_water_mark)
        )


@dataclass(frozen=True)
class _ExternalRawTable:
    """An external raw table, where data skipping relies on file statistics alone."""

    rows: DataFrame
    clock = "_ingested_at"

    def all(self) -> DataFrame:
        return self.rows

    def latest(self) -> str | None:
        return self.rows.selectExpr("CAST(max(_ingested_at) AS string)").first()[0]

    def after(self, watermark: str) -> DataFrame:
        return self.rows

    ingested_since = after


def update_fact(
    run: Run,
    name: str,
    source: RawSource | None = None,
    quarantine: bool = False,
    full: bool = False,
) -> int:
    """Merge new raw rows into a fact, or rebuild it if it has no watermark. Returns the candidate row count.

    Warehouse raw tables are tracked by load id, which also captures late-arriving and deleted rows,
    so the result always matches a full rebuild. Raw tables from an external ``source`` are tracked by
    ``_ingested_at``. The watermark is committed last, so a retry after an interruption merges the same rows.
    """
    fact, state = _FACTS[name], run.warehouse.state
    raw_table = (
        _ExternalRawTable(source(fact.raw_table))
        if source
        else _WarehouseRawTable(run.table(fact.raw_table))
    )
    target_watermark = _Watermark(
        raw_table.clock,
        quarantine,
        raw_table.latest(),
        0 if source else get_last_removal_load_id(run),
    )
    saved_state = state.get(get_watermark_name(name))
    watermark = _Watermark(**saved_state) if saved_state else None

    if full or watermark is None or not watermark.can_continue_as(target_watermark):
        candidate_count = publish(run, name, fact.build(raw_table.all()), quarantine)
    elif watermark != target_watermark:
        candidate_count = _merge_changes(
            run,
            fact,
            raw_table,
            watermark,
            watermark.removals_until < target_watermark.removals_until,
        )
    else:
        run.log("mart_current", model=name)
        return 0
    state.set(get_watermark_name(name), asdict(target_watermark))
    return candidate_count


def get_last_removal_load_id(run: Run) -> int:
    """Return the id of the latest load that deleted raw rows, or 0 if none did. Reads the journal directly."""
    if not run.warehouse.has("removed_keys"):
        return 0
    return (
        run.table("removed_keys")
        .scan()
        .selectExpr("coalesce(max(partition_load), 0)")
        .first()[0]
    )


def _merge_changes(
    run: Run,
    fact: _FactSpec,
    raw_table: _WarehouseRawTable | _ExternalRawTable,
    watermark: _Watermark,
    has_removals: bool,
) -> int:
    """Recompute and merge changed units, using recent raw rows for inserts and the full history for deletes."""
    new_df = raw_table.after(watermark.taken_until).where(
        f"{watermark.clock} > {literal(watermark.taken_until)}"
    )
    changed_units_df = run.scratch.save(
        new_df.withColumnRenamed("id", "match_id").selectExpr(*fact.unit).distinct()
    )
    version_dfs, replaced_keys = [new_df], []
    if min_ingested_at := new_df.selectExpr(
        "CAST(min(_ingested_at) AS string)"
    ).first()[0]:
        # A stored row older than every new row cannot supersede any of them.
        recent_df = raw_table.ingested_since(min_ingested_at).where(
            f"_ingested_at >= {literal(min_ingested_at)}"
        )
        version_dfs = [
            semi_join(recent_df, changed_units_df.withColumnRenamed("match_id", "id"))
        ]
    if has_removals:
        removals_df = run.table("removed_keys").scan(table_name=fact.raw_table)
        removed_keys_df = removals_df.where(
            f"partition_load > {watermark.removals_until}"
        )
        removed_keys_df = removed_keys_df.selectExpr(
            *(column for column in fact.unit if column in removed_keys_df.columns)
        )
        raw_keys_df = removed_keys_df.withColumnRenamed("match_id", "id")
        version_dfs.append(
            semi_join(run.table(fact.raw_table).scan_near(raw_keys_df), raw_keys_df)
        )
        replaced_keys.append(removed_keys_df)

    candidates_df = run.scratch.save(fact.build(union_all(version_dfs)))
    replaced_keys.append(
        candidates_df.selectExpr(*fact.key) if fact.key else changed_units_df
    )
    return merge_into(
        run, fact.name, candidates_df, replaced_keys, watermark.quarantine
    )

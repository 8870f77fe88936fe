"""Maintain tables from a stream of match versions that may be late, duplicated or out of order.

A correction can arrive years after a match, so no watermark could safely evict its state. State is
therefore stored in a table instead of executor memory, with the latest processed version of each match.
The state table is written last, so retrying a partially completed batch detects the same changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.models.intermediate import current_matches
from touchline.models.marts import fct_match_events
from touchline.models.results import aggregate_team_results, explode_team_results
from touchline.operators.frames import union_all
from touchline.operators.joins import excluding, semi_join
from touchline.operators.versions import filter_new_or_changed
from touchline.plans.run import Run
from touchline.schemas import FACTS, SCOPE
from touchline.storage.table import Table
from touchline.storage.warehouse import Warehouse
from touchline.streaming.sink import start_stream

_VERSION_COLUMNS = (*FACTS["fct_matches"], "_ingested_at")
_SCOPED_MATCH_KEY = (*SCOPE, "match_id")


def start_match_events(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``fct_match_events``. A newer version replaces all events of its match.

    This is an alternative to the batch build of that fact table, so run only one of the two per warehouse.
    """

    def replace_events(
        run: Run, updates_df: DataFrame, superseded_df: DataFrame, state_table: Table
    ) -> None:
        match_keys_df = union_all(
            df.selectExpr(*_SCOPED_MATCH_KEY) for df in (updates_df, superseded_df)
        )
        run.table("fct_match_events").merge(fct_match_events(updates_df), match_keys_df)

    return _start_version_stream(
        warehouse,
        "match_events",
        versions,
        replace_events,
        every,
        "goals",
        "bookings",
        "substitutions",
    )


def start_team_totals(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``team_totals``. Affected teams are re-aggregated to reflect corrections."""

    def replace_totals(
        run: Run, updates_df: DataFrame, superseded_df: DataFrame, state_table: Table
    ) -> None:
        team_keys_df = union_all(
            explode_team_results(df).selectExpr(*SCOPE, "team_id")
            for df in (updates_df, superseded_df)
        )
        affected_teams_df = run.scratch.save(team_keys_df.distinct())
        unchanged_df = excluding(
            state_table.scan_for(affected_teams_df), updates_df.selectExpr("match_id")
        )
        matches_df = union_all(
            df.selectExpr(*_VERSION_COLUMNS) for df in (unchanged_df, updates_df)
        )
        totals_df = aggregate_team_results(
            semi_join(explode_team_results(matches_df), affected_teams_df), SCOPE
        )
        run.table("team_totals").merge(run.scratch.save(totals_df), affected_teams_df)

    return _start_version_stream(
        warehouse, "team_totals", versions, replace_totals, every
    )


def _start_version_stream(
    warehouse: Warehouse,
    name: str,
    versions: DataFrame,
    apply_updates: Callable[[Run, DataFrame, DataFrame, Table], None],
    every: str | None,
    *array_columns: str,
) -> StreamingQuery:
    """Call ``apply_updates`` with each batch's new versions, the versions they supersede, and the state table.

    A new version may move a match to another season, so matches are looked up by ID once per batch.
    Later steps then read only the partitions of the affected seasons.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        state_table = run.table(f"{name}_versions")
        incoming_df = run.scratch.save(
            current_matches(batch_df).selectExpr(*_VERSION_COLUMNS, *array_columns)
        )
        match_ids_df = incoming_df.selectExpr("match_id")
        existing_df = run.scratch.save(
            semi_join(state_table.scan_near(match_ids_df), match_ids_df)
        )
        updates_df = run.scratch.save(
            filter_new_or_changed(
                incoming_df, existing_df, ["match_id"], is_same="false"
            )
        )
        superseded_df = semi_join(existing_df, updates_df.selectExpr("match_id"))
        apply_updates(run, updates_df, superseded_df, state_table)
        state_table.merge(updates_df, superseded_df.selectExpr(*_SCOPED_MATCH_KEY))

    return start_stream(warehouse, f"stream_{name}", versions, write_batch, every)

"""Replace or delete competition seasons. These are the only jobs that delete rows from the raw tables.

Both record the affected keys first, so that the next build propagates the deletes to the fact tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.literals import literal
from touchline.ingest.resources import RESOURCES, Resource
from touchline.ingest.responses import filter_by_resource, parse_responses
from touchline.ingest.rows import (
    get_keyed_records,
    get_latest_rows,
    filter_requested_responses,
    get_planned_records,
)
from touchline.ingest.scopes import get_planned_competitions
from touchline.models.lineage import Models
from touchline.operators.frames import aggregate, derive, summary_table, union_all
from touchline.operators.joins import excluding, semi_join
from touchline.plans.run import Run
from touchline.plans.setup import with_load_metadata
from touchline.plans.skips import store_rejects, report_unknown_codes
from touchline.schemas import SCOPE, SCOPED_RAW

REFRESHABLE_RESOURCES = tuple(table.removeprefix("raw_") for table in SCOPED_RAW)


@dataclass(frozen=True)
class _TableReplacement:
    """A pending replacement for one raw table, fully prepared before any table is modified."""

    scopes: DataFrame
    rows: DataFrame
    report: DataFrame


def refresh_raw(
    run: Run,
    responses: DataFrame,
    plan_codes: DataFrame,
    competitions: Sequence[str] | DataFrame,
    season: int | None = None,
    resource: str | None = None,
) -> DataFrame:
    """Replace the matches, standings and scorers of the given competitions with their latest landed records.

    ``competitions`` is a list of codes or a DataFrame with a ``code`` column. A season is replaced
    only if a readable response for it has landed, so a failed fetch never empties it. Teams and
    persons are shared across competitions and are not modified. Returns the outcome per table and season.
    """
    requested_codes_df = _get_requested_codes(run, competitions)
    if resource is not None and resource not in REFRESHABLE_RESOURCES:
        raise ValueError(
            f"Cannot refresh {resource!r}; choose from {', '.join(REFRESHABLE_RESOURCES)}."
        )
    resource_names = REFRESHABLE_RESOURCES if resource is None else (resource,)

    planned_df = get_planned_competitions(
        parse_responses(filter_by_resource(responses, "competitions")),
        semi_join(plan_codes, requested_codes_df),
    )
    known_competitions_df = run.scratch.save(
        planned_df.where("competition_id IS NOT NULL")
    )
    landed_df = filter_requested_responses(
        filter_by_resource(responses, *resource_names), known_competitions_df, season
    )
    parsed_df = run.scratch.save(parse_responses(landed_df), split_by="resource")
    report_unknown_codes(run, requested_codes_df, known_competitions_df)
    store_rejects(run, parsed_df)

    replacements = run.for_each(
        [RESOURCES[name] for name in resource_names],
        lambda spec: _prepare_replacement(
            run, parsed_df, known_competitions_df, season, spec
        ),
    )
    report_df = run.scratch.save(
        union_all(replacement.report for replacement in replacements.values())
    )
    load_id = _record_removals(
        run,
        {spec.table: replacement.scopes for spec, replacement in replacements.items()},
    )

    def apply_replacement(spec: Resource) -> None:
        run.table(spec.table).merge(
            with_load_metadata(spec.table, replacements[spec].rows, load_id),
            replacements[spec].scopes,
        )

    run.for_each(replacements, apply_replacement)
    run.journal("refreshed_scopes", report_df, load_id)
    _log_outcomes(run, report_df, [spec.table for spec in replacements])
    return run.warehouse.read("refreshed_scopes", _load_id=load_id)


def delete_scope(run: Run, competition: str, season: int | None = None) -> None:
    """Delete a competition, or one of its seasons, from the raw matches, standings and scorers.

    Applies to every stored competition that currently has the given code. This is a no-op for an
    unknown code, an empty scope or a missing table.
    """
    competitions_df = Models(run.warehouse.read).dim_competitions
    scopes_df = competitions_df.where(f"code = {literal(competition)}").selectExpr(
        "competition_id"
    )
    if season is not None:
        scopes_df = derive(scopes_df, season_year=f"CAST({literal(season)} AS bigint)")
    scopes_df = run.scratch.save(scopes_df)
    if scopes_df.isEmpty():
        run.warn("codes_unknown", codes=1, competition=competition)
        return
    _record_removals(run, dict.fromkeys(SCOPED_RAW, scopes_df))
    run.for_each(SCOPED_RAW, lambda name: run.table(name).delete(scopes_df))
    run.log("scope_deleted", competition=competition, season=season)


def _get_requested_codes(
    run: Run, competitions: Sequence[str] | DataFrame
) -> DataFrame:
    if isinstance(competitions, DataFrame):
        return competitions.selectExpr("code")
    codes = [competitions] if isinstance(competitions, str) else competitions
    if not codes or not all(codes):
        raise ValueError("A refresh must name at least one competition.")
    return summary_table(run.spark, "code string", [[code] for code in codes])


def _prepare_replacement(
    run: Run,
    parsed_df: DataFrame,
    known_competitions_df: DataFrame,
    season: int | None,
    resource: Resource,
) -> _TableReplacement:
    table = run.table(resource.table)
    response_status_df = filter_requested_responses(
        filter_by_resource(parsed_df, resource.name), known_competitions_df, season
    ).selectExpr(*SCOPE, "status")
    scopes_df = run.scratch.save(
        response_status_df.where("status = 'readable'").selectExpr(*SCOPE).distinct()
    )
    inserts_df = get_latest_rows(
        get_keyed_records(
            get_planned_records(parsed_df, resource, known_competitions_df, season),
            resource,
        ),
        resource,
    )
    inserts_df = run.scratch.save(inserts_df)
    if not resource.keyed_by_scope:
        # An id may already exist under any other season, so this lookup scans the ids of all seasons.
        ids_df = run.scratch.save(inserts_df.selectExpr(*resource.key))
        out_of_scope_ids_df = excluding(
            semi_join(table.scan(), ids_df), scopes_df
        ).selectExpr(*resource.key)
        inserts_df = excluding(
            inserts_df, run.scratch.save(out_of_scope_ids_df.distinct())
        )

    deletes_df = semi_join(table.scan_for(scopes_df), scopes_df)
    status_dfs = [
        response_status_df,
        derive(deletes_df, status="'deleted'"),
        derive(inserts_df, status="'inserted'"),
    ]
    report_df = aggregate(
        union_all(
            df.selectExpr(f"'{resource.table}' AS table_name", *SCOPE, "status")
            for df in status_dfs
        ),
        ["table_name", *SCOPE],
        outcome="if(bool_or(status = 'readable'), 'replaced', 'kept')",
        rows_deleted="count_if(status = 'deleted')",
        rows_inserted="count_if(status = 'inserted')",
    )
    return _TableReplacement(scopes_df, inserts_df, report_df)


def _log_outcomes(run: Run, report_df: DataFrame, tables: list[str]) -> None:
    outcome_rows = aggregate(
        report_df, ["table_name", "outcome"], scopes="count(*)"
    ).collect()
    scope_counts = {(row.table_name, row.outcome): row.scopes for row in outcome_rows}
    for table in tables:
        replaced_count = scope_counts.get((table, "replaced"), 0)
        kept_count = scope_counts.get((table, "kept"), 0)
        run.log("scopes_replaced", table=table, scopes=replaced_count)
        if kept_count or not replaced_count:
            run.warn(
                "scopes_kept",
                table=table,
                unreadable_scopes=kept_count,
                reason="no readable response",
            )


def _record_removals(run: Run, scopes_by_table: dict[str, DataFrame]) -> int:
    """Record the matches and scopes whose raw rows are about to be deleted. Returns the load id used."""
    load_id = run.warehouse.next_load_id()
    removed_keys = []
    for table_name, scopes_df in scopes_by_table.items():
        match_id_expr = "id" if table_name == "raw_matches" else "CAST(NULL AS bigint)"
        deletes_df = semi_join(run.table(table_name).scan_for(scopes_df), scopes_df)
        removed_keys.append(
            deletes_df.selectExpr(
                f"'{table_name}' AS table_name", f"{match_id_expr} AS match_id", *SCOPE
            )
        )
    run.journal("removed_keys", union_all(removed_keys).distinct(), load_id)
    return load_id

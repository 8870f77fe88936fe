"""Load landed responses into the raw tables.

One idempotent job handles both backfills and daily loads: it appends only missing rows, so a rerun adds no
duplicates, even after an interruption. Competitions and seasons are processed as columns rather than in loops.
"""

from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.ingest.audit import build_audit_entries
from touchline.ingest.resources import PER_SEASON_RESOURCES, RESOURCES, Resource
from touchline.ingest.responses import filter_by_resource, parse_responses
from touchline.ingest.rows import (
    get_changed_rows,
    fingerprint_records,
    get_first_record_positions,
    get_keyed_records,
    get_latest_rows,
    filter_requested_responses,
    get_rows_at_positions,
    get_planned_records,
)
from touchline.ingest.scopes import get_latest_competition_ids, get_planned_competitions
from touchline.ingest.squads import explode_squad_listings
from touchline.operators.frames import derive, summary_table, union_all
from touchline.operators.joins import excluding, semi_join, bloom_prefilter
from touchline.operators.versions import first_per_key
from touchline.plans.run import Run
from touchline.plans.setup import with_load_metadata
from touchline.plans.skips import (
    store_rejects,
    report_missing_details,
    report_unknown_codes,
)
from touchline.sources.landing import LandingZone


@dataclass(frozen=True)
class LoadOptions:
    """Options that control what is loaded. Defaults to everything in the plan.

    ``track_changes`` lists resources whose existing ids may receive new versions; standings and
    scorers always track changes. Use ``carry_over`` when each load sees only newly landed responses,
    so that those that cannot be processed yet are deferred to the next load. With ``audit``, the
    outcome of every record is written to ``load_log``.
    """

    resources: tuple[str, ...] = tuple(RESOURCES)
    competition: str | None = None
    season: int | None = None
    track_changes: tuple[str, ...] = ()
    carry_over: bool = False
    audit: bool = False

    def __post_init__(self) -> None:
        unknown = [
            name
            for name in (*self.resources, *self.track_changes)
            if name not in RESOURCES
        ]
        if unknown or not self.resources:
            raise ValueError(
                f"Unknown resources {unknown}; choose from {', '.join(RESOURCES)}."
            )
        if self.carry_over and not (
            self.has_all_resources and self.competition is None and self.season is None
        ):
            raise ValueError(
                "Responses can be carried over only by a load of everything."
            )

    @classmethod
    def choose(
        cls,
        resource: str | None = None,
        competition: str | None = None,
        season: int | None = None,
    ) -> "LoadOptions":
        """Create options for one resource, competition or season. Selecting persons also loads their teams."""
        resources = {None: tuple(RESOURCES), "persons": ("teams", "persons")}.get(
            resource, (resource,)
        )
        return cls(resources, competition, season)

    @property
    def chosen(self) -> list[Resource]:
        return [
            resource for name, resource in RESOURCES.items() if name in self.resources
        ]

    @property
    def has_all_resources(self) -> bool:
        return len(self.chosen) == len(RESOURCES)

    @property
    def follows_plan(self) -> bool:
        """Whether the load depends on the planned competitions. True unless only areas are loaded."""
        return set(self.resources) != {"areas"}

    def select(self, responses: DataFrame) -> DataFrame:
        """Filter to the responses this load needs, so the rest are never parsed."""
        if not self.has_all_resources:
            lookup_resources = ["competitions"] if self.follows_plan else []
            squad_resources = ["teams"] if "persons" in self.resources else []
            responses = filter_by_resource(
                responses, *self.resources, *lookup_resources, *squad_resources
            )
        for column, value in (
            ("competition_code", self.competition),
            ("season_year", self.season),
        ):
            if value is not None:
                responses = responses.where(
                    f"resource NOT IN ({literal_list(PER_SEASON_RESOURCES)}) OR {column} = {literal(value)}"
                )
        return responses


DEFAULT_LOAD_OPTIONS = LoadOptions()

_DEFERRABLE_RESOURCES = ("competitions", "persons", "standings", "top_scorers")


@dataclass
class LoadResult:
    """Summary of a load. Appended rows have ``load_id`` in their ``_load_id`` column."""

    load_id: int
    appended: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)
    unknown_codes: int = 0
    missing_details: int = 0


def load_raw(
    run: Run,
    responses: DataFrame,
    plan_codes: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadResult:
    """Append new records from ``responses`` to the raw tables.

    Unreadable responses, unknown codes and squad members without details are recorded in dedicated
    tables and skipped. Any other failure, such as an unreadable table, aborts the run.
    """
    requested_codes_df = plan_codes
    if options.competition is not None:
        requested_codes_df = summary_table(
            run.spark, "code string", [[options.competition]]
        )
        plan_codes = plan_codes.where(f"code = {literal(options.competition)}")

    parsed_df = landed_df = run.scratch.save(
        parse_responses(options.select(responses)), split_by="resource"
    )
    if options.carry_over and not run.table("deferred_responses").is_empty():
        parsed_df = landed_df.unionByName(
            run.spark.sql(run.table("deferred_responses").view_text())
        )
    competitions_df = get_planned_competitions(parsed_df, plan_codes)
    if options.follows_plan:
        competitions_df = run.scratch.save(competitions_df)

    job = _LoadJob(
        run,
        options,
        parsed_df,
        competitions_df,
        LoadResult(run.warehouse.next_load_id()),
    )
    steps = [
        job.report_rejects,
        *(partial(job.append, resource) for resource in options.chosen),
    ]
    if options.follows_plan:
        steps.append(partial(job.report_codes, requested_codes_df))
    try:
        run.for_each(steps, lambda step: step())
    finally:
        if job.entries:
            job.write_audit()
    if options.carry_over:
        job.defer(landed_df)
    return job.result


def load_new_files(
    run: Run,
    landing: LandingZone,
    plan_codes: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadResult:
    """Run :func:`load_raw` incrementally on files that are not recorded as loaded or have changed since.

    Responses that cannot be processed yet are deferred, and files are recorded as loaded last. After adding
    a code to the plan, run :func:`load_raw` once on all files to backfill its existing responses.
    """
    new_files_df = run.scratch.save(
        excluding(landing.files(), run.warehouse.read("loaded_files"))
    )
    # Scan planning lists files on the driver anyway, so collecting the new paths adds little overhead.
    paths = [file.path for file in new_files_df.collect()]
    run.log("files_found", new=len(paths))
    if not paths:
        return LoadResult(
            run.warehouse.next_load_id(),
            {resource.table: 0 for resource in options.chosen},
        )
    result = load_raw(
        run, landing.responses(paths), plan_codes, replace(options, carry_over=True)
    )
    run.journal("loaded_files", new_files_df, result.load_id)
    return result


@dataclass(frozen=True)
class _LoadJob:
    """The steps of a single load. They share ``parsed``, so each response body is parsed only once."""

    run: Run
    options: LoadOptions
    parsed: DataFrame
    competitions: DataFrame
    result: LoadResult
    entries: list[DataFrame] = field(default_factory=list)

    def report_rejects(self) -> None:
        self.result.rejected = store_rejects(self.run, self.parsed)

    def report_codes(self, requested_codes_df: DataFrame) -> None:
        self.result.unknown_codes = report_unknown_codes(
            self.run, requested_codes_df, self.competitions
        )

    def append(self, resource: Resource) -> None:
        table = self.run.table(resource.table)
        materialize = self.run.scratch.save
        planned_df = get_planned_records(
            self.parsed, resource, self.competitions, self.options.season
        )
        if resource.name == "persons":
            planned_df = self._of_squad_members(planned_df)
        keyed_df = get_keyed_records(planned_df, resource)
        if resource.tracks_changes or resource.name in self.options.track_changes:
            deduplicated_df = materialize(
                get_latest_rows(fingerprint_records(keyed_df, resource), resource)
            )
            new_df = materialize(
                get_changed_rows(
                    deduplicated_df,
                    resource,
                    table.scan_near(deduplicated_df.selectExpr(*resource.key)),
                )
            )
        else:
            deduplicated_df = materialize(
                get_first_record_positions(keyed_df, resource)
            )
            new_df = materialize(
                excluding(
                    deduplicated_df, self._stored_among(table.name, deduplicated_df)
                )
            )
        inserts_df = get_rows_at_positions(
            bloom_prefilter(keyed_df, new_df.selectExpr("_response_id", "_place")),
            resource,
            new_df,
        )
        self.result.appended[table.name] = table.append(
            with_load_metadata(table.name, inserts_df, self.result.load_id)
        )
        self.run.log(
            "rows_appended", table=table.name, rows=self.result.appended[table.name]
        )
        if self.options.audit:
            self.entries.append(
                build_audit_entries(
                    self.parsed, resource, planned_df, deduplicated_df, new_df
                )
            )

    def write_audit(self) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        load_id = self.result.load_id
        audit_df = derive(
            union_all(self.entries), logged_at=literal(now), run_id=literal(self.run.id)
        )
        self.run.log(
            "load_audited",
            load_id=load_id,
            entries=self.run.journal("load_log", audit_df, load_id),
        )

    def defer(self, landed_df: DataFrame) -> None:
        """Defer id lookups, unmatched person details, and standings and scorers without a competition id to a later load.

        New responses are appended. A resource's deferred responses are rewritten only if some are no longer needed.
        """
        readable_df = self.parsed.where("status = 'readable'").selectExpr(
            "*", "get(records.id, 0) AS id"
        )
        details_df = self.run.scratch.save(
            filter_by_resource(readable_df, "persons").selectExpr("response_id", "id")
        )
        unresolved_codes_df = self.competitions.where(
            "competition_id IS NULL"
        ).selectExpr("competition_code")
        retained_ids = [
            get_latest_competition_ids(self.parsed).selectExpr(
                "_response_id AS response_id"
            ),
            excluding(details_df, self._stored_among("raw_persons", details_df)),
            semi_join(
                filter_by_resource(readable_df, "standings", "top_scorers"),
                unresolved_codes_df,
            ),
        ]
        retained_ids = self.run.scratch.save(
            union_all(df.selectExpr("response_id") for df in retained_ids).distinct()
        )
        table = self.run.table("deferred_responses")
        deferred_df = table.read().selectExpr("resource", "response_id")
        newly_deferred_df = excluding(
            semi_join(
                filter_by_resource(landed_df, *_DEFERRABLE_RESOURCES), retained_ids
            ),
            deferred_df,
        )
        table.merge(
            first_per_key(newly_deferred_df, ["response_id"], ["fetched_at"]),
            excluding(deferred_df, retained_ids),
        )

    def _stored_among(self, table_name: str, materialized_df: DataFrame) -> DataFrame:
        """Return the ids in ``materialized_df`` that already exist in the raw table.

        Spark knows the size of a materialized table, so a small load can filter the stored ids
        during the scan instead of shuffling them all.
        """
        return semi_join(
            self.run.warehouse.read(table_name).selectExpr("id"),
            materialized_df.selectExpr("id"),
        ).distinct()

    def _of_squad_members(self, details_df: DataFrame) -> DataFrame:
        members_df = explode_squad_listings(
            filter_requested_responses(
                self.parsed, self.competitions, self.options.season
            )
        ).selectExpr("person_id")
        if self.options.carry_over:
            members_df = members_df.unionByName(
                self.run.warehouse.read("missing_persons")
            )
        member_ids_df = self.run.scratch.save(
            members_df.selectExpr("person_id AS id").distinct()
        )
        known_ids_df = union_all(
            df.selectExpr("id")
            for df in (self.run.warehouse.read("raw_persons"), details_df)
        )
        missing_ids_df = excluding(
            member_ids_df, semi_join(known_ids_df, member_ids_df).distinct()
        )
        self.result.missing_details = report_missing_details(
            self.run, missing_ids_df.toDF("person_id")
        )
        return semi_join(details_df, member_ids_df)

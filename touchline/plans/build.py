"""Build the star schema from the raw tables, using one of two data quality policies.

:func:`build_marts` quarantines invalid rows and publishes the rest. :func:`build_with_quality_gates`
blocks every model that has an invalid row, along with all of its downstream models.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from touchline.models import intermediate
from touchline.models.directory import person_directory
from touchline.models.lineage import LAYERS, Models, RawSource
from touchline.models.marts import dim_seasons
from touchline.operators.frames import summary_table, union_all
from touchline.plans.facts import get_last_removal_load_id, update_fact
from touchline.plans.publish import publish, get_watermark_name
from touchline.plans.run import Run
from touchline.quality.checks import ModelLookup, check_results
from touchline.quality.rules import CHECKS, Check, get_checks_for_models
from touchline.schemas import CHECK_RESULTS, FACTS, MARTS, SCOPE, SCOPED_RAW, ddl
from touchline.storage.layout import quarantine_of


@dataclass(frozen=True)
class ModelOutcome:
    """A model's build result: ``built``, ``failed`` its checks, or ``skipped`` due to an upstream failure."""

    status: str
    failed_checks: int | None = None
    row_count: int | None = None


def build_marts(
    run: Run,
    source: RawSource | None = None,
    marts: Iterable[str] = MARTS,
    quarantine: bool = True,
    full: bool = False,
) -> dict[str, int]:
    """Rebuild the dimensions and merge changes into the facts. Returns the candidate row count per mart.

    Raw tables are read from ``source`` if given, otherwise from the warehouse. With ``quarantine``, rows
    that fail a check are written to ``quarantined_<mart>`` instead of the mart. A mart whose warehouse
    raw tables are unchanged is skipped, unless ``full`` forces a full rebuild.
    """
    requested_marts = set(marts)
    if unknown := requested_marts - set(MARTS):
        raise ValueError(
            f"Unknown marts {sorted(unknown)}; choose from {', '.join(MARTS)}."
        )
    models = Models(source or run.warehouse.read)
    candidate_counts = {}

    def rebuild_dimension(
        mart: str, build_df: Callable[[], DataFrame], *raw_tables: str
    ) -> None:
        state = run.warehouse.state
        input_versions = (
            None if source else _get_input_versions(run, raw_tables, quarantine)
        )
        if (
            input_versions
            and not full
            and state.get(get_watermark_name(mart)) == input_versions
        ):
            candidate_counts[mart] = 0
            run.log("mart_current", model=mart)
        else:
            candidate_counts[mart] = publish(run, mart, build_df(), quarantine)
            state.set(get_watermark_name(mart), input_versions)

    def build_mart(mart: str) -> None:
        if mart in FACTS:
            candidate_counts[mart] = update_fact(run, mart, source, quarantine, full)
        else:
            rebuild_dimension(mart, lambda: models[mart], mart.replace("dim_", "raw_"))
        if mart == "fct_matches" and "dim_seasons" in requested_marts:
            rebuild_dimension(
                "dim_seasons",
                lambda: _build_seasons_from_stored_matches(run, models),
                "raw_competitions",
                "raw_matches",
            )

    run.for_each(
        sorted(
            {
                "fct_matches" if mart == "dim_seasons" else mart
                for mart in requested_marts
            }
        ),
        build_mart,
    )
    return candidate_counts


def _get_input_versions(
    run: Run, raw_tables: Sequence[str], quarantine: bool
) -> dict[str, int]:
    """Return the input versions and settings a dimension depends on. Only season-scoped tables have deletes."""
    removal_load_id = (
        get_last_removal_load_id(run) if set(raw_tables) & set(SCOPED_RAW) else 0
    )
    return {"quarantine": quarantine, "removal": removal_load_id} | {
        name: run.table(name).last_load() for name in raw_tables
    }


def _build_seasons_from_stored_matches(run: Run, models: Models) -> DataFrame:
    """Build the season dimension from two columns of the stored matches, without parsing their raw JSON."""
    tables = [
        name
        for name in ("fct_matches", quarantine_of("fct_matches"))
        if run.warehouse.has(name)
    ]
    matches_df = union_all(run.table(name).scan().selectExpr(*SCOPE) for name in tables)
    return dim_seasons(
        intermediate.int_competition_seasons(matches_df, models.stg_competitions)
    )


def build_directory(run: Run, source: RawSource | None = None) -> int:
    """Rebuild and overwrite ``person_directory``. Returns the number of persons."""
    person_count = run.table("person_directory").replace(
        person_directory(Models(source or run.warehouse.read))
    )
    run.log("mart_rebuilt", model="person_directory", rows=person_count)
    return person_count


def run_checks(
    run: Run, models: ModelLookup, checks: Sequence[Check] = CHECKS
) -> list[Row]:
    """Run data quality checks, append the results to ``check_results``, and record a run warning if any fail."""
    results = check_results(models, checks).collect()
    run.journal("check_results", summary_table(run.spark, ddl(CHECK_RESULTS), results))
    if failed_checks := sorted(
        f"{row.model}.{row.check_name}({row.column_name})"
        for row in results
        if not row.passed
    ):
        run.warn("checks_failed", checks=failed_checks)
    run.log("checks_run", checks=len(results), failed=len(failed_checks))
    return results


def build_with_quality_gates(
    run: Run, source: RawSource | None = None
) -> dict[str, ModelOutcome]:
    """Build all 18 models layer by layer, validating each before building its downstream models.

    Only the latest version of each id is validated. Staging and intermediate models become views. A
    mart is written only if it and all upstream models pass; otherwise its existing data is retained.
    """
    models = Models(source or run.warehouse.read, current_only=True)
    models.expose()
    models = models.parsed_once(run.scratch.save)
    outcomes: dict[str, ModelOutcome] = {}
    for layer in LAYERS:
        ready_models = [
            name
            for name, deps in layer.items()
            if all(outcomes[dep].status == "built" for dep in deps)
        ]
        outcomes |= dict.fromkeys(layer, ModelOutcome("skipped"))
        if ready_models:
            outcomes |= _build_layer(run, models, ready_models)
    if blocked_models := {
        name: outcome.status
        for name, outcome in outcomes.items()
        if outcome.status != "built"
    }:
        run.warn("models_held_back", models=blocked_models)
    return outcomes


def _build_layer(
    run: Run, models: Models, model_names: list[str]
) -> dict[str, ModelOutcome]:
    """Build and validate one layer. Marts are materialized first, so exactly the validated rows are published."""
    model_dfs = run.for_each(
        model_names,
        lambda name: run.scratch.save(models[name]) if name in MARTS else models[name],
    )
    results = run_checks(run, model_dfs, get_checks_for_models(*model_names))
    outcomes = {}
    for name in model_names:
        model_results = [row for row in results if row.model == name]
        failed_count = sum(not row.passed for row in model_results)
        outcomes[name] = ModelOutcome(
            "failed" if failed_count else "built",
            failed_count,
            max(row.row_count or 0 for row in model_results),
        )
    passed_marts = [
        name
        for name in model_names
        if name in MARTS and outcomes[name].status == "built"
    ]
    run.for_each(passed_marts, lambda name: publish(run, name, model_dfs[name]))
    return outcomes

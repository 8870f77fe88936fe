"""End-to-end jobs that process landed responses through to the marts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from touchline.plans.build import build_marts
from touchline.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    LoadResult,
    load_new_files,
    load_raw,
)
from touchline.plans.refresh import refresh_raw
from touchline.plans.run import Run
from touchline.schemas import MARTS
from touchline.sources.landing import LandingZone


def load_and_build(
    run: Run,
    source: LandingZone | DataFrame,
    plan_codes: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    quarantine: bool = True,
) -> LoadResult:
    """Run the daily job: load landed responses, then update the marts.

    A landing zone is read incrementally (new files only); a DataFrame of responses is read in full.
    Skipped responses do not block the build, but a load error does. Each step derives its pending work
    from stored state, so an interrupted run can safely be restarted.
    """
    load_fn = load_new_files if isinstance(source, LandingZone) else load_raw
    load_result = load_fn(run, source, plan_codes, options)
    build_marts(run, quarantine=quarantine)
    return load_result


def refresh_and_build(
    run: Run,
    responses: DataFrame,
    plan_codes: DataFrame,
    competitions: Sequence[str] | DataFrame,
    season: int | None = None,
    resource: str | None = None,
    marts: Iterable[str] = MARTS,
    quarantine: bool = True,
) -> DataFrame:
    """Refresh competition seasons in the raw tables and propagate the changes to the marts."""
    outcomes_df = refresh_raw(
        run, responses, plan_codes, competitions, season, resource
    )
    build_marts(run, marts=marts, quarantine=quarantine)
    return outcomes_df

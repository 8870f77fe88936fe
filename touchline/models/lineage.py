"""Dependency graph of the 18 models, built from one set of raw tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from touchline.models import intermediate, marts, staging
from touchline.operators.versions import newest
from touchline.schemas import MARTS, RAW

# Returns a raw table by name, e.g. Dataset.table or Warehouse.read.
RawSource = Callable[[str], DataFrame]

STAGING = tuple(table.replace("raw_", "stg_") for table in RAW)
INTERMEDIATE = ("int_match_events", "int_competition_seasons")
VIEWS = (*STAGING, *INTERMEDIATE)
MODELS = (*VIEWS, *MARTS)

# Models and their dependencies, in build order. Each layer depends only on earlier layers.
LAYERS = (
    dict.fromkeys(STAGING, ()),
    {
        "int_match_events": ("stg_matches",),
        "int_competition_seasons": ("stg_matches", "stg_competitions"),
        "dim_areas": ("stg_areas",),
        "dim_competitions": ("stg_competitions",),
        "dim_teams": ("stg_teams",),
        "dim_persons": ("stg_persons",),
        "fct_matches": ("stg_matches",),
        "fct_standings": ("stg_standings",),
        "fct_top_scorers": ("stg_top_scorers",),
    },
    {
        "dim_seasons": ("int_competition_seasons",),
        "fct_match_events": ("int_match_events", "fct_matches"),
    },
)


class Models:
    """Lazily built DataFrames for all models.

    With ``current_only``, the staging models are deduplicated to the latest version of each id.
    """

    def __init__(self, raw: RawSource, current_only: bool = False):
        self.raw = raw
        self._current_only = current_only

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model by name."""
        if name not in MODELS:
            raise KeyError(name)
        return getattr(self, name)

    def expose(self, *names: str) -> None:
        """Register models as temporary SQL views. Defaults to the staging and intermediate models."""
        for name in names or VIEWS:
            self[name].createOrReplaceTempView(name)

    def parsed_once(self, materialise: Callable[[DataFrame], DataFrame]) -> "Models":
        """Return models that share parsed match data, for jobs that read many models, such as the checks.

        ``materialise`` saves the parsed matches as one narrow table, which all six match models read.
        The resulting ``stg_matches`` has the same rows as the view, but only the match fact columns.
        """
        versions = materialise(
            intermediate.match_versions(self.raw("raw_matches")).drop("referees")
        )
        models = Models(self.raw, self._current_only)
        models.stg_matches = self._loads(versions, "match_id").selectExpr(
            *MARTS["fct_matches"], "_ingested_at"
        )
        models.current_matches = newest(versions, "match_id")
        models.fct_matches = marts.fct_matches(models.current_matches)
        return models

    @cached_property
    def stg_areas(self) -> DataFrame:
        return self._loads(staging.stg_areas(self.raw("raw_areas")), "area_id")

    @cached_property
    def stg_competitions(self) -> DataFrame:
        return self._loads(
            staging.stg_competitions(self.raw("raw_competitions")), "competition_id"
        )

    @cached_property
    def stg_matches(self) -> DataFrame:
        return self._loads(staging.stg_matches(self.raw("raw_matches")), "match_id")

    @cached_property
    def stg_teams(self) -> DataFrame:
        return self._loads(staging.stg_teams(self.raw("raw_teams")), "team_id")

    @cached_property
    def stg_persons(self) -> DataFrame:
        return self._loads(staging.stg_persons(self.raw("raw_persons")), "person_id")

    @cached_property
    def stg_standings(self) -> DataFrame:
        return staging.stg_standings(self.raw("raw_standings"))

    @cached_property
    def stg_top_scorers(self) -> DataFrame:
        return staging.stg_top_scorers(self.raw("raw_top_scorers"))

    @cached_property
    def current_matches(self) -> DataFrame:
        return intermediate.current_matches(self.raw("raw_matches"))

    @cached_property
    def int_match_events(self) -> DataFrame:
        return intermediate.int_match_events(self.current_matches)

    @cached_property
    def int_competition_seasons(self) -> DataFrame:
        return intermediate.int_competition_seasons(
            self.fct_matches, self.stg_competitions
        )

    @cached_property
    def dim_areas(self) -> DataFrame:
        return marts.dim_areas(self.stg_areas)

    @cached_property
    def dim_competitions(self) -> DataFrame:
        return marts.dim_competitions(self.stg_competitions)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return marts.dim_teams(self.stg_teams)

    @cached_property
    def dim_persons(self) -> DataFrame:
        return marts.dim_persons(self.stg_persons)

    @cached_property
    def dim_seasons(self) -> DataFrame:
        return marts.dim_seasons(self.int_competition_seasons)

    @cached_property
    def fct_matches(self) -> DataFrame:
        return marts.fct_matches(
            intermediate.current_matches(self.raw("raw_matches"), with_lists=False)
        )

    @cached_property
    def fct_standings(self) -> DataFrame:
        return marts.fct_standings(self.stg_standings)

    @cached_property
    def fct_top_scorers(self) -> DataFrame:
        return marts.fct_top_scorers(self.stg_top_scorers)

    @cached_property
    def fct_match_events(self) -> DataFrame:
        return marts.fct_match_events(self.current_matches)

    def _loads(self, staging_df: DataFrame, key: str) -> DataFrame:
        return newest(staging_df, key) if self._current_only else staging_df

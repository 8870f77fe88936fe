"""Definitions of the 69 data quality checks, by model and column."""

from collections.abc import Sequence
from dataclasses import dataclass

from touchline.functions.literals import literal_list
from touchline.models.staging import SCORER_KEY, STANDING_KEY
from touchline.schemas import SCOPE

# Accepted values for the source's enum fields.
COMPETITION_TYPES = ("LEAGUE", "CUP")
STATUSES = (
    "SCHEDULED",
    "TIMED",
    "LIVE",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "AWARDED",
    "POSTPONED",
    "SUSPENDED",
    "CANCELLED",
)
STAGES = (
    "REGULAR_SEASON",
    "LEAGUE_STAGE",
    "GROUP_STAGE",
    "PLAYOFFS",
    "LAST_32",
    "LAST_16",
    "QUARTER_FINALS",
    "SEMI_FINALS",
    "THIRD_PLACE",
    "FINAL",
)
WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")
POSITIONS = (
    "Goalkeeper",
    "Defence",
    "Centre-Back",
    "Right-Back",
    "Left-Back",
    "Midfield",
    "Central Midfield",
    "Defensive Midfield",
    "Attacking Midfield",
    "Left Midfield",
    "Right Midfield",
    "Offence",
    "Centre-Forward",
    "Right Winger",
    "Left Winger",
)
TABLE_TYPES = ("TOTAL", "HOME", "AWAY")
EVENT_TYPES = ("GOAL", "BOOKING", "SUBSTITUTION")

UNIQUENESS_CHECK_NAMES = ("unique", "unique_combination")


@dataclass(frozen=True)
class Check:
    """A data quality check on a model.

    ``unique`` ignores nulls, while ``unique_combination`` treats them as equal. ``not_null``
    rejects them, and ``accepted_values`` allows them.
    """

    model: str
    name: str
    columns: tuple[str, ...]
    accepted: tuple[str, ...] = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    @property
    def label(self) -> str:
        return f"{self.name}({self.column_name})"

    @property
    def is_uniqueness(self) -> bool:
        return self.name in UNIQUENESS_CHECK_NAMES

    @property
    def suspects(self) -> str:
        """SQL predicate matching failing rows or, for uniqueness checks, the rows to check for duplicates."""
        column = self.columns[0]
        return {
            "unique": f"{column} IS NOT NULL",
            "unique_combination": "true",
            "not_null": f"{column} IS NULL",
            "accepted_values": f"{column} NOT IN ({literal_list(self.accepted)})",
        }[self.name]


def declare_checks(
    model: str, *key: str, filled: Sequence[str] = (), **accepted: tuple[str, ...]
) -> list[Check]:
    """Build a model's checks: a unique, non-null key, non-null ``filled`` columns, and accepted values."""
    return [
        Check(model, "unique" if len(key) == 1 else "unique_combination", key),
        *(Check(model, "not_null", (column,)) for column in (*key, *filled)),
        *(
            Check(model, "accepted_values", (column,), values)
            for column, values in accepted.items()
        ),
    ]


CHECKS = (
    *declare_checks("stg_areas", "area_id"),
    *declare_checks("stg_competitions", "competition_id", type=COMPETITION_TYPES),
    *declare_checks(
        "stg_matches", "match_id", status=STATUSES, stage=STAGES, winner=WINNERS
    ),
    *declare_checks("stg_teams", "team_id"),
    *declare_checks("stg_persons", "person_id", position=POSITIONS),
    *declare_checks("stg_standings", *STANDING_KEY, type=TABLE_TYPES),
    *declare_checks("stg_top_scorers", *SCORER_KEY),
    *declare_checks(
        "int_match_events",
        "event_id",
        filled=["event_type", "match_id"],
        event_type=EVENT_TYPES,
    ),
    *declare_checks("int_competition_seasons", *SCOPE),
    *declare_checks("dim_areas", "area_id"),
    *declare_checks("dim_competitions", "competition_id"),
    *declare_checks("dim_teams", "team_id"),
    *declare_checks("dim_persons", "person_id"),
    *declare_checks("dim_seasons", "season_key", filled=SCOPE),
    *declare_checks(
        "fct_matches",
        "match_id",
        filled=["competition_id"],
        status=STATUSES,
        stage=STAGES,
        winner=WINNERS,
    ),
    *declare_checks(
        "fct_standings",
        "standing_id",
        filled=[*SCOPE, "team_id", "type"],
        type=TABLE_TYPES,
    ),
    *declare_checks("fct_top_scorers", "scorer_id", filled=SCORER_KEY),
    *declare_checks(
        "fct_match_events",
        "event_id",
        filled=["match_id", "event_type"],
        event_type=EVENT_TYPES,
    ),
)

# Staging checks with no equivalent mart check. Builds that quarantine invalid rows also apply them to the marts.
INHERITED_CHECKS = (
    Check("dim_competitions", "accepted_values", ("type",), COMPETITION_TYPES),
    Check("dim_persons", "accepted_values", ("position",), POSITIONS),
    Check("fct_standings", "not_null", ("matchday",)),
)


def get_checks_by_name(*names: str) -> list[Check]:
    """Return the declared checks with the given names, such as ``not_null``."""
    return [check for check in CHECKS if check.name in names]


def get_checks_for_models(*models: str) -> list[Check]:
    """Return the declared checks for the given models."""
    return [check for check in CHECKS if check.model in models]


def get_publish_checks(mart: str) -> list[Check]:
    """Return the checks that a row must pass to be published to a mart."""
    return [check for check in (*CHECKS, *INHERITED_CHECKS) if check.model == mart]

"""Source API resources and their load configuration."""

from dataclasses import dataclass

from touchline.schemas import SCOPE

# Earliest season to load unless a specific year is requested.
FIRST_SEASON = 2022

# The competitions to load when no plan is given: nine leagues and three cups.
DEFAULT_PLAN = (
    "PL",
    "ELC",
    "BL1",
    "PD",
    "SA",
    "FL1",
    "DED",
    "PPL",
    "BSA",
    "CL",
    "EC",
    "WC",
)

# Number of entries in a scorer list that count as the season's top scorers.
TOP_SCORERS_LIMIT = 50

# Source API rate limit, over a sliding 60-second window.
REQUESTS_PER_MINUTE = 10

# Array field holding the records of each list response. A persons response is a single top-level record.
LIST_FIELDS = {
    "areas": "areas",
    "competitions": "competitions",
    "competition_detail": "seasons",
    "matches": "matches",
    "teams": "teams",
    "standings": "standings",
    "top_scorers": "scorers",
}

KNOWN_RESOURCES = (*LIST_FIELDS, "persons")

# Resources requested per competition and season.
PER_SEASON_RESOURCES = ("matches", "teams", "standings", "top_scorers")

# Columns that sort records in arrival order.
FETCH_ORDER = ("_ingested_at", "_response_id", "_place")

_RENAMED_FIELDS = {"group_name": "group", "table_rows": "table"}


@dataclass(frozen=True)
class Resource:
    """Load configuration for a resource backed by a raw table.

    By default, the first record for each key is inserted and never updated. If ``tracks_changes``
    is set, the latest record is appended whenever it differs from the stored version.
    """

    name: str
    key: tuple[str, ...] = ("id",)
    tracks_changes: bool = False
    order: tuple[str, ...] = FETCH_ORDER

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def keyed_by_scope(self) -> bool:
        """Whether the key starts with the competition and season, which come from the request."""
        return self.key[: len(SCOPE)] == SCOPE


RESOURCES = {
    resource.name: resource
    for resource in (
        Resource("areas"),
        Resource("competitions"),
        Resource("matches"),
        Resource(
            "teams",
            order=(
                "_ingested_at",
                "competition_code",
                "season_year",
                "_response_id",
                "_place",
            ),
        ),
        Resource("persons"),
        Resource(
            "standings",
            (*SCOPE, "matchday", "type", "stage", "group_name"),
            tracks_changes=True,
        ),
        Resource("top_scorers", (*SCOPE, "player_id"), tracks_changes=True),
    )
}


def source_field(column: str) -> str:
    """Return the source JSON field for a raw column, usually the column name in camelCase."""
    first, *rest = _RENAMED_FIELDS.get(column, column).split("_")
    return first + "".join(word.capitalize() for word in rest)

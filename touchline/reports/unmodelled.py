"""Reports on raw data that is not modelled in the star schema."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import day, boolean, integer, parse_typed_array
from touchline.models.results import filter_played_matches
from touchline.models.staging import MATCH_FACT_FIELDS, MATCH_SCOPE_FIELDS
from touchline.operators.flatten import flatten
from touchline.operators.frames import aggregate, derive
from touchline.operators.sorted_groups import sort_groups
from touchline.operators.versions import newest
from touchline.schemas import SCOPE


def season_calendar(raw_matches: DataFrame) -> DataFrame:
    """Derive each season's dates from its matches, since ``dim_seasons`` holds the current season's dates."""
    flattened = flatten(
        raw_matches,
        **MATCH_SCOPE_FIELDS,
        starts=day("season.startDate"),
        ends=day("season.endDate"),
    )
    return aggregate(
        newest(flattened, "id"),
        SCOPE,
        start_date="min(starts)",
        end_date="max(ends)",
        first_kickoff="min(utc_date)",
        last_kickoff="max(utc_date)",
        matches="count(*)",
    )


def shootout_results(raw_matches: DataFrame) -> DataFrame:
    """Return played matches that had a penalty shootout, with total kicks and each team's shootout score."""
    kicks = parse_typed_array(
        "penalties", team_id=integer("team.id"), scored=boolean("scored")
    )
    matches = filter_played_matches(
        newest(derive(flatten(raw_matches, **MATCH_FACT_FIELDS), shootout=kicks), "id")
    )
    score_template = "CAST(size(filter(shootout, kick -> kick.scored AND kick.team_id = {}_team_id)) AS bigint)"
    return matches.where("size(shootout) > 0").selectExpr(
        "id AS match_id",
        *SCOPE,
        "home_team_id",
        "away_team_id",
        "CAST(size(shootout) AS bigint) AS kicks",
        *(
            f"{score_template.format(side)} AS {side}_scored"
            for side in ("home", "away")
        ),
        "winner",
    )


def player_transfers(stg_persons: DataFrame) -> DataFrame:
    """Detect changes in each person's team between loads. ``dim_persons`` keeps only the latest state."""
    snapshots = aggregate(
        stg_persons, ["person_id", "_ingested_at"], team_id="max(current_team_id)"
    )
    sorted_snapshots = sort_groups(
        snapshots.where("team_id IS NOT NULL"), ["person_id"], ["_ingested_at"]
    )
    with_previous = sorted_snapshots.nearby(
        1, before="lag(struct(team_id, _ingested_at)) OVER ({group})"
    ).rows()
    return with_previous.where("before.team_id != team_id").selectExpr(
        "person_id",
        "before.team_id AS from_team_id",
        "team_id AS to_team_id",
        "before._ingested_at AS last_seen_before",
        "_ingested_at AS first_seen_after",
    )

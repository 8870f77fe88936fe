"""Staging models: the raw tables renamed, typed and flattened, without business rules."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import day, integer, leading_year, text
from touchline.operators.flatten import flatten, explode_json_array
from touchline.operators.versions import newest
from touchline.schemas import SCOPE

STANDING_KEY = (*SCOPE, "matchday", "type", "team_id")
SCORER_KEY = (*SCOPE, "person_id")

# season_year is the year the season starts, regardless of the match date.
MATCH_SCOPE_FIELDS = {
    "competition_id": integer("competition.id"),
    "season_year": leading_year("season.startDate"),
}

MATCH_FACT_FIELDS = MATCH_SCOPE_FIELDS | {
    "home_team_id": integer("home_team.id"),
    "away_team_id": integer("away_team.id"),
    "home_score_full": integer("score.fullTime.home"),
    "away_score_full": integer("score.fullTime.away"),
    "home_score_half": integer("score.halfTime.home"),
    "away_score_half": integer("score.halfTime.away"),
    "winner": text("score.winner"),
}


def with_scope(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Add ``competition_id`` and ``season_year`` to raw matches from their JSON. Other tables are unchanged."""
    return (
        flatten(raw_df, **MATCH_SCOPE_FIELDS) if table_name == "raw_matches" else raw_df
    )


def stg_areas(raw_areas: DataFrame) -> DataFrame:
    """Return all versions of each area, with the parent area's id and name."""
    areas = flatten(
        raw_areas,
        parent_area_id=integer("parent_area.id"),
        parent_area_name=text("parent_area.name"),
    )
    return areas.selectExpr(
        "id AS area_id",
        "name",
        "code",
        "parent_area_id",
        "parent_area_name",
        "_ingested_at",
    )


def stg_competitions(raw_competitions: DataFrame) -> DataFrame:
    """Return all versions of each competition, with its area and current season."""
    fields = {
        "area_id": integer("area.id"),
        "area_name": text("area.name"),
        "current_season_id": integer("current_season.id"),
        "current_season_start_date": day("current_season.startDate"),
        "current_season_end_date": day("current_season.endDate"),
    }
    return flatten(raw_competitions, **fields).selectExpr(
        "id AS competition_id",
        "name",
        "code",
        "type",
        *fields,
        "last_updated",
        "_ingested_at",
    )


def stg_matches(raw_matches: DataFrame) -> DataFrame:
    """Return all versions of each match, with competition, season, teams and score. Arrays remain JSON strings."""
    matches = flatten(
        raw_matches,
        **MATCH_FACT_FIELDS,
        competition_code=text("competition.code"),
        season_start_date=day("season.startDate"),
        home_team_name=text("home_team.name"),
        away_team_name=text("away_team.name"),
    )
    return matches.selectExpr(
        "id AS match_id",
        "competition_id",
        "competition_code",
        "season_start_date",
        "season_year",
        "matchday",
        "stage",
        "status",
        "utc_date",
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        "home_score_full",
        "away_score_full",
        "home_score_half",
        "away_score_half",
        "winner",
        "goals",
        "bookings",
        "substitutions",
        "referees",
        "_ingested_at",
    )


def stg_teams(raw_teams: DataFrame) -> DataFrame:
    """Return all versions of each team, with its area."""
    return flatten(
        raw_teams, area_id=integer("area.id"), area_name=text("area.name")
    ).selectExpr(
        "id AS team_id",
        "name",
        "short_name",
        "tla",
        "area_id",
        "area_name",
        "founded",
        "club_colors",
        "venue",
        "last_updated",
        "_ingested_at",
    )


def stg_persons(raw_persons: DataFrame) -> DataFrame:
    """Return all versions of each person, with their current team id."""
    return flatten(raw_persons, current_team_id=integer("current_team.id")).selectExpr(
        "id AS person_id",
        "name",
        "first_name",
        "last_name",
        "date_of_birth",
        "nationality",
        "position",
        "current_team_id",
        "last_updated",
        "_ingested_at",
    )


def stg_standings(raw_standings: DataFrame) -> DataFrame:
    """Return the latest standings entry per team, matchday and table type, as reported by the source.

    One load can list a team twice, in different stages. The entry with more games played is kept, and
    the remaining columns act as tiebreakers, so deduplication is deterministic.
    """
    fields = {
        "position": integer("position"),
        "team_id": integer("team.id"),
        "team_name": text("team.name"),
        "points": integer("points"),
        "played_games": integer("playedGames"),
        "won": integer("won"),
        "drawn": integer("draw"),
        "lost": integer("lost"),
        "goals_for": integer("goalsFor"),
        "goals_against": integer("goalsAgainst"),
        "goal_difference": integer("goalDifference"),
    }
    output_columns = [*SCOPE, "matchday", "type", "stage", "group_name", *fields]
    entries = explode_json_array(raw_standings, "table_rows", **fields).selectExpr(
        *output_columns, "_ingested_at"
    )
    tiebreakers = [
        column
        for column in output_columns
        if column not in (*STANDING_KEY, "played_games")
    ]
    return newest(entries, *STANDING_KEY, ties=["played_games", *tiebreakers])


def stg_top_scorers(raw_top_scorers: DataFrame) -> DataFrame:
    """Return the latest totals per scorer and season. Within one load, the row with the most goals is kept."""
    scorers = flatten(
        raw_top_scorers,
        person_name=text("player.name"),
        team_id=integer("team.id"),
        team_name=text("team.name"),
    ).selectExpr(
        *SCOPE,
        "player_id AS person_id",
        "person_name",
        "team_id",
        "team_name",
        "goals",
        "assists",
        "penalties",
        "_ingested_at",
    )
    return newest(
        scorers,
        *SCORER_KEY,
        ties=["goals", "person_name", "team_id", "team_name", "assists", "penalties"],
    )

"""Analytical reports computed from the exported raw tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.queries.trial import load_models
from touchline.reports import areas, matches, people, standings, teams, unmodelled


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished matches with competition and team names, newest first."""
    models = load_models(spark, data_dir)
    return matches.match_results(
        models.fct_matches, models.dim_competitions, models.dim_teams
    )


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's event timeline, with its score, referees and player names."""
    models = load_models(spark, data_dir)
    return matches.match_detail(models.current_matches, models.dim_persons)


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each match's status, kick-off time and score as validity intervals."""
    return matches.match_history(load_models(spark, data_dir).stg_matches)


def score_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score after every goal, flagging opening goals, equalisers and lead changes."""
    return matches.score_progression(load_models(spark, data_dir).current_matches)


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results and home advantage by competition, season and matchday, with a grand total."""
    return matches.results_rollup(load_models(spark, data_dir).fct_matches)


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate attendance quantiles, including the median, per competition season."""
    return matches.attendance_quantiles(load_models(spark, data_dir).current_matches)


def league_table(
    spark: SparkSession,
    data_dir: str,
    competition_id: int | None = None,
    season_year: int | None = None,
    matchday: int | None = None,
) -> DataFrame:
    """Return standings with competition and team names. Defaults to each competition season's latest matchday."""
    models = load_models(spark, data_dir)
    return standings.league_table(
        models.fct_standings,
        models.dim_competitions,
        models.dim_teams,
        competition_id,
        season_year,
        matchday,
    )


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table after every matchday, recomputed from results."""
    return standings.standings_by_matchday(load_models(spark, data_dir).fct_matches)


def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each team's position and points between stored snapshots."""
    return standings.standings_movement(load_models(spark, data_dir).fct_standings)


def position_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' last known league position and points as of kick-off."""
    models = load_models(spark, data_dir)
    return standings.position_at_kickoff(models.fct_matches, models.stg_standings)


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches played, wins, draws, losses, goals and points per team and season."""
    models = load_models(spark, data_dir)
    return teams.team_season_stats(models.fct_matches, models.dim_teams)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and rest period before every match."""
    return teams.team_form(load_models(spark, data_dir).fct_matches)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return teams.team_streaks(load_models(spark, data_dir).fct_matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have played each other."""
    return teams.head_to_head(load_models(spark, data_dir).fct_matches)


def scorer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's ranked scorers, with player and club names."""
    models = load_models(spark, data_dir)
    return people.scorer_leaderboard(
        models.fct_top_scorers, models.dim_persons, models.dim_teams
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals, assists, cards and substitutions per player and season."""
    models = load_models(spark, data_dir)
    return people.player_season_stats(models.current_matches, models.dim_persons)


def substitute_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each team's substitutes score or assist after coming on."""
    return people.substitute_impact(load_models(spark, data_dir).current_matches)


def referee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches, cards and penalty goals per main referee and season."""
    return people.referee_stats(load_models(spark, data_dir).current_matches)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of players in match events per season, per competition and overall."""
    return people.active_players(load_models(spark, data_dir).current_matches)


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's actual start and end dates, and its first and last kick-off."""
    return unmodelled.season_calendar(load_models(spark, data_dir).raw("raw_matches"))


def shootout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of every penalty shoot-out."""
    return unmodelled.shootout_results(load_models(spark, data_dir).raw("raw_matches"))


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's team changes, with the loads before and after each change."""
    return unmodelled.player_transfers(load_models(spark, data_dir).stg_persons)


def area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every area paired with each of its ancestors, at any depth."""
    return areas.area_hierarchy(load_models(spark, data_dir).stg_areas)


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitions, teams and matches per area, including all descendant areas."""
    models = load_models(spark, data_dir)
    return areas.area_rollup(
        models.stg_areas, models.dim_competitions, models.dim_teams, models.fct_matches
    )

WITH passed AS (SELECT model, content FROM mart_candidates WHERE NOT quarantined),
good_competitions AS (SELECT * FROM dim_competitions m WHERE ('dim_competitions', to_json(m)) IN (FROM passed)),
good_persons AS (SELECT * FROM dim_persons m WHERE ('dim_persons', to_json(m)) IN (FROM passed)),
good_matches AS (SELECT * FROM fct_matches m WHERE ('fct_matches', to_json(m)) IN (FROM passed)),
good_standings AS (SELECT * FROM fct_standings m WHERE ('fct_standings', to_json(m)) IN (FROM passed)),
season AS (SELECT competition_id, 2025 AS season_year FROM good_competitions WHERE code = 'PL'),
everything AS (
    WITH dim_competitions AS (FROM good_competitions), dim_persons AS (FROM good_persons),
        fct_matches AS (FROM good_matches), fct_standings AS (FROM good_standings)
    SELECT 'match_results' AS report, * FROM over_marts(match_results)
    UNION ALL BY NAME SELECT 'league_table' AS report, * FROM over_marts(league_table)
    UNION ALL BY NAME SELECT 'scorer_leaderboard' AS report, * FROM over_marts(scorer_leaderboard)
    UNION ALL BY NAME SELECT 'team_season_stats' AS report, * FROM over_marts(team_season_stats)
    UNION ALL BY NAME SELECT 'match_detail' AS report, * FROM over_marts(match_detail)
), third_matchday AS (
    WITH dim_competitions AS (FROM good_competitions),
        fct_matches AS (FROM good_matches NATURAL JOIN season WHERE matchday = 3),
        fct_standings AS (FROM good_standings NATURAL JOIN season WHERE matchday = 3)
    SELECT 'match_results' AS report, * FROM over_marts(match_results)
    UNION ALL BY NAME SELECT 'league_table' AS report, * FROM over_marts(league_table)
)
SELECT 'all' AS selection, * FROM everything
UNION ALL BY NAME SELECT 'chosen' AS selection, * FROM third_matchday
UNION ALL BY NAME
SELECT 'chosen' AS selection, * FROM everything
WHERE report IN ('scorer_leaderboard', 'team_season_stats') AND (competition_id, season_year) IN (FROM season)
    OR report = 'match_detail' AND match_id = (
        SELECT match_id FROM third_matchday WHERE report = 'match_results' ORDER BY utc_date DESC, match_id LIMIT 1)

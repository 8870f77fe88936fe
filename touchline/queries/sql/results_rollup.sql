SELECT *, goals / matches AS goals_per_match, home_wins / matches AS home_win_share
FROM (
    SELECT CASE grouping(competition_id, season_year, matchday)
            WHEN 0 THEN 'matchday' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'all' END AS total_level,
        competition_id, season_year, matchday, count(*) AS matches,
        count(*) FILTER (home_score_full > away_score_full) AS home_wins,
        count(*) FILTER (home_score_full = away_score_full) AS draws,
        count(*) FILTER (home_score_full < away_score_full) AS away_wins,
        sum(home_score_full + away_score_full)::BIGINT AS goals
    FROM played_matches
    GROUP BY ROLLUP (competition_id, season_year, matchday)
)
WHERE matches > 0

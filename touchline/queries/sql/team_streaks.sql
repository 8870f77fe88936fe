SELECT team_id,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[DL]')]) AS longest_winning,
    list_max([len(run) FOR run IN regexp_split_to_array(results, 'L')]) AS longest_unbeaten,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[WD]')]) AS longest_losing,
    results[-1] AS current_result, len(results) - len(rtrim(results, results[-1])) AS current_length
FROM (
    SELECT team_id, string_agg(result, '' ORDER BY utc_date, match_id) AS results
    FROM match_sides WHERE utc_date IS NOT NULL GROUP BY ALL
)

SELECT *, failures = 0 AS passed
FROM (
    SELECT model, check_name, column_name,
        if(check_name = 'not_null', count(*) FILTER (offends), count(DISTINCT found) FILTER (offends)) AS failures
    FROM declared_checks NATURAL LEFT JOIN checked_rows
    GROUP BY model, check_name, column_name
)

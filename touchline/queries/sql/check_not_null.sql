SELECT model, column_name, count(row_no) AS row_count, count(*) FILTER (offends) AS null_rows
FROM declared_checks NATURAL LEFT JOIN checked_rows
WHERE check_name = 'not_null'
GROUP BY ALL

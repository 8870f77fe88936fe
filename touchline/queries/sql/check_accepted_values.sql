SELECT model, column_name, found[1] AS bad_value, count(*) AS row_count
FROM checked_rows WHERE offends AND is_declared AND check_name = 'accepted_values'
GROUP BY ALL

SELECT model, column_name, array_to_string([coalesce(part, 'null') FOR part IN found], ',') AS key_value,
    count(*) AS row_count
FROM checked_rows WHERE offends AND check_name LIKE 'unique%'
GROUP BY ALL

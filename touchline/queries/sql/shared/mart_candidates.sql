-- Every candidate row of the nine marts, with whether it is quarantined. An empty mart has one row of nulls.
SELECT model, content, quarantined
FROM (SELECT DISTINCT model FROM declared_checks WHERE model[:3] IN ('dim', 'fct'))
LEFT JOIN (SELECT model, row_no, content, bool_or(offends) AS quarantined FROM checked_rows GROUP BY ALL) USING (model)

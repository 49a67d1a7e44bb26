SELECT table_name, CAST(formatted_timestamp AS DATE) AS event_date,
       CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after
FROM (
    SELECT 'passengers' AS table_name, *, count(*) AS copies FROM passenger_rows GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'flights' AS table_name, *, count(*) AS copies FROM flight_rows GROUP BY ALL
)
GROUP BY ALL

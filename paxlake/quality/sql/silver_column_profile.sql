WITH counts AS (
    SELECT 'passengers' AS table_name, column_name, cell, count(*) AS n
    FROM passenger_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (category, crid, passenger_type, uci))
    GROUP BY ALL
    UNION ALL
    SELECT 'flights', column_name, cell, count(*)
    FROM flight_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        aircraft_type, booking_class, booking_status, operating_airline, codeshare_agreement,
        departure_date, arrival_date, destination_airport, origin_airport))
    GROUP BY ALL
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS num_rows,
       CAST(sum(if(cell IS NULL, n, 0)) AS BIGINT) AS num_null,
       CAST(sum(if(cell = '', n, 0)) AS BIGINT) AS num_empty,
       count(cell) AS num_distinct, CAST(max(length(cell)) AS INTEGER) AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM counts
GROUP BY ALL

SELECT CAST(formatted_timestamp AS DATE) AS event_date, count(*) AS num_lines,
       count(*) FILTER (doc IS NULL) AS num_corrupt,
       CAST(coalesce(sum(len(passengers)), 0) AS BIGINT) AS num_passenger_rows,
       CAST(coalesce(sum(len(products)), 0) AS BIGINT) AS num_flight_rows
FROM bronze_lines
GROUP BY ALL

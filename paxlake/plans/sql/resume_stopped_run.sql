SELECT file_name, count(*) AS num_lines,
       CAST(coalesce(sum(len(passengers)), 0) AS BIGINT) AS num_passenger_rows,
       CAST(coalesce(sum(len(products)), 0) AS BIGINT) AS num_flight_rows
FROM bronze_lines
GROUP BY ALL

SELECT origin_airport AS airport, count(*) AS num_connections, count(*) FILTER (layover_minutes < 60) AS num_tight,
       count(*) FILTER (operating_airline <> previous_airline) AS num_interline,
       avg(layover_minutes) AS avg_layover_minutes
FROM itineraries
WHERE connects
GROUP BY ALL

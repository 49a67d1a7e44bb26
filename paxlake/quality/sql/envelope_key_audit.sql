WITH people AS (
    SELECT envelop_number, formatted_timestamp, count(*) AS n FROM (SELECT DISTINCT * FROM passenger_rows) GROUP BY ALL
), legs AS (
    SELECT envelop_number, formatted_timestamp, count(*) AS n FROM (SELECT DISTINCT * FROM flight_rows) GROUP BY ALL
), mixed AS (
    SELECT DISTINCT envelop_number, formatted_timestamp, true AS is_mixed
    FROM passenger_rows a JOIN passenger_rows b USING (envelop_number, formatted_timestamp, tattoo)
    WHERE a.uci <> b.uci
)
SELECT envelop_number, formatted_timestamp,
       CASE WHEN people.n IS NULL THEN 'no_passengers' WHEN legs.n IS NULL THEN 'no_flights'
            WHEN is_mixed THEN 'mixed_bookings' END AS finding,
       coalesce(people.n, 0) AS num_passenger_rows, coalesce(legs.n, 0) AS num_flight_rows
FROM people
FULL JOIN legs USING (envelop_number, formatted_timestamp)
LEFT JOIN mixed USING (envelop_number, formatted_timestamp)
WHERE envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL AND finding IS NOT NULL

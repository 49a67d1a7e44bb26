WITH flown AS (
    SELECT operating_airline, departure, arrival FROM confirmed WHERE arrival > departure
), steps AS (
    SELECT operating_airline, departure AS instant, 1 AS step FROM flown
    UNION ALL
    SELECT operating_airline, arrival, -1 FROM flown
    UNION ALL
    SELECT operating_airline, unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY)), 0
    FROM (SELECT DISTINCT operating_airline FROM flown)
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY operating_airline ORDER BY instant) AS airborne FROM steps
)
SELECT operating_airline, CAST(instant AS DATE) AS flight_date, CAST(airborne AS BIGINT) AS peak_passengers,
       instant AS peak_at
FROM levels
WHERE year(instant) = 2019 AND airborne > 0
QUALIFY row_number() OVER (PARTITION BY operating_airline, flight_date ORDER BY airborne DESC, instant) = 1

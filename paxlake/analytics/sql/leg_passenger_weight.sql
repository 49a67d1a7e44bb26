WITH weighed AS (
    SELECT *, CASE WHEN isfinite(weight) AND weight > 0 THEN weight END AS usable FROM confirmed
), filled AS (
    SELECT *, coalesce(usable, avg(usable) OVER (PARTITION BY passenger_type), avg(usable) OVER ()) AS expected
    FROM weighed
)
SELECT departure_date, origin_airport, destination_airport, count(*) AS num_passengers,
       count(*) FILTER (usable IS NULL) AS num_estimated, sum(expected) AS total_weight
FROM filled
GROUP BY ALL

SELECT operating_airline, aircraft_type, strftime(departure, '%Y-%m') AS departure_month,
       count(*) AS num_passengers, count(*) FILTER (km IS NULL) AS num_unmeasured,
       coalesce(sum(km), 0) AS passenger_km
FROM (
    SELECT c.*,
        CASE WHEN abs(o.latitude) <= 90 AND abs(d.latitude) <= 90
                  AND abs(o.longitude) <= 180 AND abs(d.longitude) <= 180
             THEN 2 * 6371 * asin(sqrt(least(1,
                  sin(radians(d.latitude - o.latitude) / 2) ** 2
                  + cos(radians(o.latitude)) * cos(radians(d.latitude))
                    * sin(radians(d.longitude - o.longitude) / 2) ** 2))) END AS km
    FROM confirmed c
    LEFT JOIN directory o ON o.iata = origin_airport
    LEFT JOIN directory d ON d.iata = destination_airport
    WHERE departure IS NOT NULL
)
GROUP BY ALL

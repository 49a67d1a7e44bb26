WITH numbered AS (
    SELECT *, count(*) FILTER (NOT connects) OVER (
        PARTITION BY crid ORDER BY departure, origin_airport, destination_airport) AS journey
    FROM itineraries
), journeys AS (
    SELECT first(origin_airport ORDER BY departure) AS journey_origin,
           last(destination_airport ORDER BY departure) AS journey_destination,
           count(*) AS legs, epoch(last(arrival ORDER BY departure) - min(departure)) / 3600 AS hours
    FROM numbered
    GROUP BY crid, journey
)
SELECT journey_origin, journey_destination, count(*) AS num_journeys, count(*) FILTER (legs = 1) AS num_direct,
       CAST(max(legs) AS INTEGER) AS max_legs, avg(hours) AS avg_hours
FROM journeys
GROUP BY ALL

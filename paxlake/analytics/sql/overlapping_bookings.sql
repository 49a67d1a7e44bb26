WITH legs AS (SELECT * FROM confirmed WHERE crid <> '' AND arrival > departure)
SELECT a.crid, a.departure_date, a.origin_airport, a.destination_airport, a.arrival_date, count(*) AS num_overlaps
FROM legs a
JOIN legs b ON a.crid = b.crid AND a.passenger_leg <> b.passenger_leg
    AND a.departure < b.arrival AND b.departure < a.arrival
GROUP BY ALL

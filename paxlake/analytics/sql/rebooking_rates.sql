WITH customers AS (
    SELECT * FROM passenger_rows WHERE crid <> '' AND envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL
), shared AS (
    SELECT crid FROM customers GROUP BY crid, envelop_number, formatted_timestamp HAVING count(DISTINCT uci) > 1
    UNION
    SELECT crid FROM customers WHERE age BETWEEN 0 AND 120
    GROUP BY crid HAVING max(year(formatted_timestamp) - age) - min(year(formatted_timestamp) - age) > 3
), legs AS (
    SELECT *, [crid, CASE WHEN crid IN (FROM shared) THEN uci ELSE '' END] AS traveller,
           booking_status IN ('CONFIRMED', 'WAITLISTED', 'REQUESTED') AS is_live
    FROM versions
    WHERE crid <> '' AND (uci <> '' OR crid NOT IN (FROM shared))
        AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
), current_legs AS (
    SELECT *, min(formatted_timestamp) FILTER (is_live) OVER leg AS booked_at
    FROM legs
    WINDOW leg AS (PARTITION BY traveller, departure_date, origin_airport, destination_airport)
    QUALIFY recency = max(recency) OVER leg
), cancellations AS (
    SELECT c.origin_airport, c.destination_airport, min(epoch(b.booked_at - c.formatted_timestamp)) / 3600 AS hours
    FROM current_legs c
    LEFT JOIN current_legs b ON b.traveller = c.traveller AND b.is_live
        AND b.origin_airport = c.origin_airport AND b.destination_airport = c.destination_airport
        AND b.booked_at BETWEEN c.formatted_timestamp AND c.formatted_timestamp + INTERVAL 7 DAY
    WHERE c.booking_status = 'CANCELLED'
    GROUP BY c.recency, c.origin_airport, c.destination_airport
)
SELECT origin_airport, destination_airport, count(*) AS num_cancelled, count(hours) AS num_rebooked,
       count(hours) / count(*) AS rebooking_rate, avg(hours) AS avg_hours
FROM cancellations
GROUP BY ALL

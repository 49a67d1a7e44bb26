WITH waits AS (
    SELECT * FROM versions WHERE booking_status = 'WAITLISTED'
    QUALIFY recency = min(recency) OVER (PARTITION BY passenger_leg)
), waited AS (
    SELECT operating_airline, booking_class, epoch((
        SELECT min(v.formatted_timestamp) FROM versions v
        WHERE v.passenger_leg = w.passenger_leg AND v.recency > w.recency AND v.booking_status = 'CONFIRMED'
    ) - formatted_timestamp) / 3600 AS hours
    FROM waits w
)
SELECT operating_airline, booking_class, count(*) AS num_waitlisted, count(hours) AS num_cleared,
       median(hours) AS median_hours
FROM waited
GROUP BY ALL

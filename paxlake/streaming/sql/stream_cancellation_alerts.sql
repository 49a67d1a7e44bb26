WITH seats AS (
    SELECT origin_airport, booking_status, coalesce(len(passengers), 0) AS size,
           time_bucket(INTERVAL 6 HOURS, r.formatted_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM delivered_flights JOIN records r USING (record_id)
    WHERE r.formatted_timestamp IS NOT NULL AND origin_airport IS NOT NULL
)
SELECT origin_airport, window_start, CAST(sum(size) AS BIGINT) AS num_seats,
       CAST(sum(size) FILTER (booking_status = 'CANCELLED') AS BIGINT) AS num_cancelled
FROM seats
GROUP BY ALL
HAVING num_cancelled >= 4 AND num_cancelled * 4 >= num_seats

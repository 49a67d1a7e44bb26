SELECT from_status, to_status, count(*) AS num_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(hours) AS avg_hours
FROM (
    SELECT lag(booking_status) OVER history AS from_status, booking_status AS to_status,
           epoch(formatted_timestamp - lag(formatted_timestamp) OVER history) / 3600 AS hours
    FROM versions
    WINDOW history AS (PARTITION BY passenger_leg ORDER BY recency)
)
WHERE hours IS NOT NULL
GROUP BY from_status, to_status

SELECT
    booking_class,
    CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'after' WHEN days < 7 THEN 'week'
         WHEN days < 30 THEN 'month' WHEN days < 90 THEN 'quarter' ELSE 'longer' END AS lead_band,
    count(*) AS num_booked,
    count(*) FILTER (booking_status = 'CANCELLED') AS num_cancelled,
    num_cancelled / num_booked AS cancellation_rate
FROM (
    SELECT f.booking_class, epoch(f.departure - f.formatted_timestamp) / 86400 AS days, c.booking_status
    FROM first_versions f JOIN current_versions c USING (passenger_leg)
)
GROUP BY 1, 2

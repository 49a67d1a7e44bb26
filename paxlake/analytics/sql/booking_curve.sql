WITH states AS (
    SELECT origin_airport, destination_airport, passenger_leg, days_before,
           arg_max(booking_status IS NOT DISTINCT FROM 'CONFIRMED', recency)
               FILTER (formatted_timestamp <= departure - to_days(days_before)) AS is_confirmed
    FROM (SELECT *, unnest([180, 90, 60, 30, 14, 7, 1, 0]) AS days_before FROM versions WHERE departure IS NOT NULL)
    GROUP BY ALL
)
SELECT origin_airport, destination_airport, days_before, count(is_confirmed) AS num_known,
       count(*) FILTER (is_confirmed) AS num_confirmed
FROM states
GROUP BY ALL

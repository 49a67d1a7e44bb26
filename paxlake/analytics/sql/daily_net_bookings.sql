WITH flips AS (
    SELECT origin_airport, CAST(formatted_timestamp AS DATE) AS event_date,
           booking_status IS NOT DISTINCT FROM 'CONFIRMED' AS is_gain
    FROM versions
    QUALIFY is_gain <> lag(is_gain, 1, false) OVER (PARTITION BY passenger_leg ORDER BY recency)
), daily AS (
    SELECT origin_airport, event_date, count(*) FILTER (is_gain) AS num_gained,
           count(*) FILTER (NOT is_gain) AS num_lost
    FROM flips
    GROUP BY ALL
)
SELECT *, CAST(sum(num_gained - num_lost) OVER (PARTITION BY origin_airport ORDER BY event_date) AS BIGINT) AS balance
FROM daily

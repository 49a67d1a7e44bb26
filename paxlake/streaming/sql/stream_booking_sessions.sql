WITH moments AS (
    SELECT crid, formatted_timestamp AS moment, count(DISTINCT record_id) AS activities
    FROM delivered_passengers
    WHERE crid <> '' AND formatted_timestamp IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY crid ORDER BY moment) AS gap FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY crid ORDER BY moment) AS session
    FROM gaps
)
SELECT crid, min(moment) AS session_start, max(moment) AS session_end, CAST(sum(activities) AS BIGINT) AS num_records
FROM numbered
GROUP BY crid, session

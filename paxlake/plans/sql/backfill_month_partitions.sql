WITH stored AS (
    SELECT *, coalesce(strftime(formatted_timestamp, '%Y-%m'), 'unknown') AS event_month FROM passenger_rows
), merged AS (
    SELECT * FROM stored
    UNION
    SELECT * EXCLUDE (record_id), strftime(formatted_timestamp, '%Y-%m') FROM delivered_passengers
), backfilled AS (
    SELECT * FROM stored WHERE event_month NOT IN ('2019-04', '2019-05', '2019-06')
    UNION ALL
    SELECT * FROM merged WHERE event_month IN ('2019-04', '2019-05', '2019-06')
)
SELECT event_month, (SELECT count(*) FROM stored s WHERE s.event_month = b.event_month) AS rows_before,
       count(*) AS rows_after, count(DISTINCT crid) AS num_crids
FROM backfilled b
GROUP BY event_month

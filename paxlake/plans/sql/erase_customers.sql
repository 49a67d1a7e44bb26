WITH people AS (
    SELECT 'bronze' AS table_name, formatted_timestamp, crid, uci FROM delivered_passengers
    UNION ALL
    SELECT 'passengers', formatted_timestamp, crid, uci FROM passenger_rows
), expired AS (
    SELECT crid FROM people WHERE crid <> ''
    GROUP BY crid HAVING count(*) FILTER (formatted_timestamp >= TIMESTAMP '2019-07-01') = 0
), erased AS (
    SELECT DISTINCT crid, uci FROM people
    WHERE crid IN (FROM expired)
        OR coalesce(crid, '') = '' AND uci IN (SELECT uci FROM people SEMI JOIN expired USING (crid) WHERE uci <> '')
), gold_left AS (
    SELECT formatted_timestamp, crid
    FROM versions v ANTI JOIN erased e ON e.crid IS NOT DISTINCT FROM v.crid AND e.uci IS NOT DISTINCT FROM v.uci
    WHERE operating_airline = 'KL' AND origin_country = 'Netherlands'
        AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
    QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg) AND booking_status = 'CONFIRMED'
), counted AS (
    SELECT table_name, formatted_timestamp, crid, false AS is_after FROM people
    UNION ALL
    SELECT table_name, formatted_timestamp, crid, true
    FROM people p ANTI JOIN erased e ON e.crid IS NOT DISTINCT FROM p.crid AND e.uci IS NOT DISTINCT FROM p.uci
    UNION ALL
    SELECT 'gold', formatted_timestamp, crid, false FROM gold
    UNION ALL
    SELECT 'gold', formatted_timestamp, crid, true FROM gold_left
)
SELECT table_name, strftime(formatted_timestamp, '%Y-%m') AS event_month,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(DISTINCT crid) FILTER (is_after AND crid <> '') AS customers_after
FROM counted
GROUP BY ALL

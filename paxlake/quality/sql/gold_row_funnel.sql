WITH in_range AS (
    SELECT * FROM versions WHERE formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
), from_home AS (
    SELECT * FROM in_range WHERE operating_airline = 'KL' AND origin_country = 'Netherlands'
)
SELECT 1 AS stage_number, 'pairs' AS stage, count(*) AS num_rows
FROM passenger_rows JOIN flight_rows USING (envelop_number, formatted_timestamp)
UNION ALL SELECT 2, 'versions', count(*) FROM versions
UNION ALL SELECT 3, 'in_range', count(*) FROM in_range
UNION ALL SELECT 4, 'airline', count(*) FROM in_range WHERE operating_airline = 'KL'
UNION ALL SELECT 5, 'origin', count(*) FROM from_home
UNION ALL SELECT 6, 'newest', count(DISTINCT passenger_leg) FROM from_home
UNION ALL SELECT 7, 'confirmed', count(*) FROM gold
UNION ALL SELECT 8, 'with_age', count(age) FROM gold

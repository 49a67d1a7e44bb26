WITH countries AS (
    SELECT iata, country FROM airport_file WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id, line_number DESC) = 1
), restated AS (
    SELECT passenger_leg, d.country AS new_country
    FROM versions
    JOIN countries o ON o.iata = origin_airport
    LEFT JOIN countries d ON d.iata = destination_airport
    WHERE operating_airline = 'KL' AND o.country = 'Netherlands'
        AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
    QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg) AND booking_status = 'CONFIRMED'
)
SELECT CASE WHEN gold.passenger_leg IS NULL THEN 'insert'
            WHEN restated.passenger_leg IS NULL THEN 'delete'
            WHEN destination_country IS DISTINCT FROM new_country THEN 'moved'
            ELSE 'unchanged' END AS change,
       destination_country AS old_country, new_country, count(*) AS num_passengers
FROM gold FULL JOIN restated ON restated.passenger_leg = gold.passenger_leg
GROUP BY ALL

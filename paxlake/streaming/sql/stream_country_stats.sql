WITH newest AS (
    SELECT booking_status, age, d.country AS destination_country
    FROM delivered_versions
    JOIN directory o ON o.iata = origin_airport
    LEFT JOIN directory d ON d.iata = destination_airport
    WHERE operating_airline = 'KL' AND o.country = 'Netherlands'
        AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
    QUALIFY recency = max(recency) OVER (PARTITION BY crid, departure_date, origin_airport, destination_airport)
)
SELECT destination_country, count(*) FILTER (age >= 18) AS num_adults,
       count(*) FILTER (age < 18) AS num_children, avg(age) AS avg_age
FROM newest
WHERE booking_status = 'CONFIRMED' AND age IS NOT NULL
GROUP BY ALL

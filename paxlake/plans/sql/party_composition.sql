SELECT destination_country, party_type, count(*) AS num_parties, CAST(sum(size) AS BIGINT) AS num_passengers
FROM (
    SELECT destination_country, count(*) AS size,
        CASE WHEN count(*) >= 10 THEN 'group'
             WHEN count(age) < count(*) THEN 'unknown'
             WHEN max(age) < 18 THEN 'children_only'
             WHEN min(age) < 18 THEN 'family'
             WHEN count(*) = 1 THEN 'solo'
             ELSE 'adults' END AS party_type
    FROM gold
    GROUP BY envelop_number, formatted_timestamp, departure_date, origin_airport, destination_airport,
             destination_country
)
GROUP BY ALL

WITH standing AS (
    SELECT * FROM (
        SELECT *, unnest(range(month(formatted_timestamp), 13)) AS snapshot
        FROM versions
        WHERE operating_airline = 'KL' AND origin_country = 'Netherlands' AND year(formatted_timestamp) = 2019
    )
    QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg, snapshot)
)
SELECT printf('2019-%02d', snapshot) AS snapshot_month, destination_country, count(*) AS num_passengers,
       count(DISTINCT (departure_date, origin_airport, destination_airport)) AS num_legs
FROM standing
WHERE booking_status = 'CONFIRMED'
GROUP BY ALL

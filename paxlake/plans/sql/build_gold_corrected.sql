SELECT coalesce(crid, uci) AS passenger_id, crid, age, departure_date, origin_airport, destination_airport,
       origin_country, destination_country, CAST(dayofweek(local_datetime) + 1 AS INTEGER) AS day_of_week,
       local_datetime, envelop_number, formatted_timestamp
FROM (
    SELECT *, timezone('Europe/Amsterdam', timezone('UTC', formatted_timestamp)) AS local_datetime
    FROM versions
    WHERE year(formatted_timestamp) = 2019
    QUALIFY recency = max(recency) OVER (
        PARTITION BY coalesce(crid, uci), departure_date, origin_airport, destination_airport)
)
WHERE booking_status = 'CONFIRMED' AND operating_airline = 'KL' AND origin_country = 'Netherlands'

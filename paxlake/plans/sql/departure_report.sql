SELECT destination_country,
       CAST(dayofweek(local_departure) + 1 AS INTEGER) AS day_of_week,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(local_departure) % 12 // 3 + 1] AS season,
       count(*) AS num_passengers,
       count(DISTINCT (departure_date, origin_airport, destination_airport)) AS num_legs
FROM (SELECT *, timezone('Europe/Amsterdam', timezone('UTC', departure)) AS local_departure FROM gold)
GROUP BY 1, 2, 3

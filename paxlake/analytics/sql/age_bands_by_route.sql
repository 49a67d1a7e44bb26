SELECT operating_airline, origin_airport, destination_airport, count(*) AS num_passengers,
       count(*) FILTER (age >= 18) AS num_adults, count(*) FILTER (age < 18) AS num_children,
       count(*) FILTER (age IS NULL) AS num_unknown_age, avg(age) AS avg_age
FROM confirmed
GROUP BY ALL

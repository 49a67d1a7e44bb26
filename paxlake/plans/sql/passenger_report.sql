SELECT destination_country, day_of_week, season, count(*) AS num_passengers,
       count(*) FILTER (age >= 18) AS num_adults, count(*) FILTER (age < 18) AS num_children, avg(age) AS avg_age
FROM gold
GROUP BY ALL

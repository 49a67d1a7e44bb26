SELECT destination_country, count(*) FILTER (age >= 18) AS num_adults,
       count(*) FILTER (age < 18) AS num_children, avg(age) AS avg_age
FROM gold
WHERE age IS NOT NULL
GROUP BY ALL

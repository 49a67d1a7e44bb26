SELECT passenger_type, count(*) FILTER (age >= 18) AS num_adults, count(*) FILTER (age < 18) AS num_children
FROM passenger_rows
GROUP BY ALL

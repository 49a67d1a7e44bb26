SELECT destination_airport, avg(age) AS avg_age FROM confirmed GROUP BY ALL

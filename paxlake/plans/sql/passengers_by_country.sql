SELECT destination_country, count(*) AS num_passengers FROM gold GROUP BY ALL

SELECT date_trunc('hour', formatted_timestamp) AS window_start, country AS origin_country, count(*) AS num_legs,
       count(*) FILTER (booking_status = 'CONFIRMED') AS num_confirmed,
       count(*) FILTER (booking_status = 'CANCELLED') AS num_cancelled,
       count(*) FILTER (booking_status = 'WAITLISTED') AS num_waitlisted
FROM delivered_flights LEFT JOIN directory ON iata = origin_airport
WHERE formatted_timestamp IS NOT NULL
GROUP BY ALL

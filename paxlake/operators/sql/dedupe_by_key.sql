SELECT crid, departure_date, origin_airport, destination_airport, envelop_number, formatted_timestamp,
       booking_status, booking_class, operating_airline, age, uci,
       count(*) OVER (PARTITION BY passenger_leg) AS num_versions
FROM versions
QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg)

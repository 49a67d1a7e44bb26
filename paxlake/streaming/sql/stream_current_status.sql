SELECT crid, departure_date, origin_airport, destination_airport, envelop_number, formatted_timestamp,
       booking_status, operating_airline, age
FROM delivered_versions
QUALIFY recency = max(recency) OVER (PARTITION BY crid, departure_date, origin_airport, destination_airport)

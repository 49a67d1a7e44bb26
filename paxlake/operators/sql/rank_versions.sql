SELECT crid, departure_date, origin_airport, destination_airport,
       CAST(row_number() OVER (PARTITION BY passenger_leg ORDER BY recency DESC) AS INTEGER) AS version_rank,
       envelop_number, formatted_timestamp, booking_status, operating_airline, age
FROM versions

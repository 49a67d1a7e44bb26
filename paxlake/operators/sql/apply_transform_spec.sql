SELECT record_id, crid, age >= 18 AS is_adult, origin_airport || '-' || destination_airport AS route,
       upper(trim(booking_status, ' ')) AS status
FROM delivered_passengers JOIN delivered_flights USING (record_id)

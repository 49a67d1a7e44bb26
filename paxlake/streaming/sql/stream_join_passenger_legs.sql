SELECT envelop_number, formatted_timestamp, crid, age, departure_date, origin_airport, destination_airport,
       booking_status
FROM passenger_rows JOIN flight_rows USING (envelop_number, formatted_timestamp)

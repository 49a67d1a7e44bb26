SELECT * FROM flight_rows WHERE booking_status = 'CONFIRMED'

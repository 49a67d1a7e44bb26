SELECT * FROM flight_rows

SELECT * FROM flight_rows WHERE year(formatted_timestamp) = 2019

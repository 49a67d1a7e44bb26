SELECT crid, departure_date, origin_airport, destination_airport, envelop_number, formatted_timestamp, age
FROM confirmed

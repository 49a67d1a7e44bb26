SELECT crid, age, departure_date, origin_airport, destination_airport, origin_country, destination_country,
       day_of_week, local_datetime, envelop_number, formatted_timestamp
FROM gold

SELECT f.*, country AS destination_country, utc_offset AS destination_timezone,
       airport_id AS destination_airport_id, altitude AS destination_altitude, city AS destination_city
FROM flight_rows f LEFT JOIN directory ON iata = destination_airport

SELECT f.*, country AS origin_country, utc_offset AS origin_timezone,
       airport_id AS origin_airport_id, altitude AS origin_altitude, city AS origin_city
FROM flight_rows f LEFT JOIN directory ON iata = origin_airport

SELECT f.*,
       o.country AS origin_country, o.utc_offset AS origin_timezone, o.airport_id AS origin_airport_id,
       o.altitude AS origin_altitude, o.city AS origin_city,
       d.country AS destination_country, d.utc_offset AS destination_timezone,
       d.airport_id AS destination_airport_id, d.altitude AS destination_altitude, d.city AS destination_city
FROM flight_rows f
LEFT JOIN directory o ON o.iata = origin_airport
LEFT JOIN directory d ON d.iata = destination_airport

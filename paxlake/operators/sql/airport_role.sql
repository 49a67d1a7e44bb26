SELECT iata AS origin_airport, country AS origin_country, utc_offset AS origin_timezone,
       airport_id AS origin_airport_id, altitude AS origin_altitude, city AS origin_city
FROM directory
WHERE iata IN (SELECT origin_airport FROM flight_rows)

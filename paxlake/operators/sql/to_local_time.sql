SELECT DISTINCT
    departure_date, origin_airport, destination_airport,
    CASE zone_source
        WHEN 'name' THEN timezone(zone_name, timezone('UTC', departure))
        WHEN 'offset' THEN departure + to_minutes(minutes)
        ELSE timezone('Europe/Amsterdam', timezone('UTC', departure)) END AS local_departure
FROM located_flights LEFT JOIN airport_zones ON iata = origin_airport

SELECT DISTINCT
    departure_date, origin_airport, destination_airport,
    CASE zone_source
        WHEN 'name' THEN zone_name
        WHEN 'offset' THEN printf('%s%02d:%02d', if(minutes < 0, '-', '+'), abs(minutes) // 60, abs(minutes) % 60)
        ELSE 'Europe/Amsterdam' END AS origin_zone,
    coalesce(zone_source, 'default') AS origin_zone_source
FROM flight_rows LEFT JOIN airport_zones ON iata = origin_airport

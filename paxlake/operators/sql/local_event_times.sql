SELECT DISTINCT
    origin_airport, formatted_timestamp,
    coalesce(z.zone_source, 'default') AS zone_source,
    CASE z.zone_source
        WHEN 'name' THEN timezone(zone_name, timezone('UTC', formatted_timestamp))
        WHEN 'offset' THEN formatted_timestamp + to_minutes(minutes)
        ELSE timezone('Europe/Amsterdam', timezone('UTC', formatted_timestamp)) END AS local_datetime,
    CAST(dayofweek(local_datetime) + 1 AS INTEGER) AS day_of_week
FROM flight_rows LEFT JOIN airport_zones z ON iata = origin_airport
WHERE formatted_timestamp IS NOT NULL

SELECT crid, age, departure_date, origin_airport, destination_airport, origin_country, destination_country,
       CAST(dayofweek(local_departure) + 1 AS INTEGER) AS day_of_week, local_departure AS local_datetime,
       envelop_number, formatted_timestamp
FROM (
    SELECT *,
        CASE zone_source
            WHEN 'name' THEN timezone(zone_name, timezone('UTC', departure))
            WHEN 'offset' THEN departure + to_minutes(minutes)
            ELSE timezone('Europe/Amsterdam', timezone('UTC', departure)) END AS local_departure
    FROM gold JOIN airport_zones ON iata = origin_airport
)

SELECT DISTINCT
    envelop_number, formatted_timestamp,
    CAST(dayofweek(timezone('Europe/Amsterdam', timezone('UTC', formatted_timestamp))) + 1 AS INTEGER)
        AS day_of_week
FROM flight_rows

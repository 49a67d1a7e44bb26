SELECT table_name, strftime(formatted_timestamp, '%Y-%m') AS event_month, count(*) AS num_rows,
       count(DISTINCT envelop_number) AS num_envelope_numbers
FROM (
    SELECT 'travelrecord' AS table_name, envelop_number, formatted_timestamp
    FROM records WHERE landed_at >= TIMESTAMPTZ '2019-07-01 00:00:00+00'
    UNION ALL SELECT 'passengers', envelop_number, formatted_timestamp FROM passenger_rows
    UNION ALL SELECT 'passengers', envelop_number, formatted_timestamp FROM delivered_passengers
    UNION ALL SELECT 'flights', envelop_number, formatted_timestamp FROM flight_rows
    UNION ALL SELECT 'flights', envelop_number, formatted_timestamp FROM delivered_flights
)
GROUP BY ALL

WITH all_passengers AS (
    SELECT * FROM passenger_rows
    UNION ALL
    SELECT * EXCLUDE (record_id) FROM delivered_passengers
    UNION ALL
    SELECT envelop_number, formatted_timestamp, try_cast(regexp_extract(p ->> 'age', '^[-+]?\d+$') AS BIGINT),
           p ->> 'category', p ->> 'crid', p ->> 'passengerType',
           try_cast(regexp_extract(p ->> 'tattoo', '^[-+]?\d+$') AS BIGINT), p ->> 'uci',
           try_cast(regexp_extract(p ->> 'weight', '^[-+.\deE]+$') AS DOUBLE)
    FROM (SELECT *, unnest(passengers) AS p FROM bronze_lines)
), all_flights AS (
    SELECT * FROM flight_rows
    UNION ALL
    SELECT * EXCLUDE (record_id) FROM delivered_flights
    UNION ALL
    SELECT envelop_number, formatted_timestamp, p ->> 'aircraftType', p ->> 'bookingClass', p ->> 'bookingStatus',
           p ->> '$.flight.operatingAirline', p ->> 'codeshareAgreement', p ->> '$.flight.departureDate',
           p ->> '$.flight.arrivalDate', p ->> '$.flight.destinationAirport', p ->> '$.flight.originAirport'
    FROM (SELECT *, unnest(products) AS p FROM bronze_lines)
)
SELECT 'passengers' AS table_name, strftime(formatted_timestamp, '%Y-%m') AS event_month,
       count(*) AS rows_loaded, count(DISTINCT all_passengers) AS rows_cleaned
FROM all_passengers GROUP BY ALL
UNION ALL
SELECT 'flights', strftime(formatted_timestamp, '%Y-%m'), count(*), count(DISTINCT all_flights)
FROM all_flights GROUP BY ALL

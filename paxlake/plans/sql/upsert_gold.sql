WITH rebuilt AS (
    SELECT crid, departure_date, origin_airport, destination_airport, age, d.country AS destination_country,
           envelop_number, formatted_timestamp
    FROM (SELECT * FROM passenger_rows UNION SELECT * EXCLUDE (record_id) FROM delivered_passengers)
    JOIN (SELECT * FROM flight_rows UNION SELECT * EXCLUDE (record_id) FROM delivered_flights)
        USING (envelop_number, formatted_timestamp)
    JOIN directory o ON o.iata = origin_airport
    LEFT JOIN directory d ON d.iata = destination_airport
    WHERE operating_airline = 'KL' AND o.country = 'Netherlands'
        AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
    QUALIFY booking_status = 'CONFIRMED' AND row_number() OVER (
        PARTITION BY crid, departure_date, origin_airport, destination_airport
        ORDER BY formatted_timestamp DESC, envelop_number DESC,
                 booking_status IS DISTINCT FROM 'CONFIRMED' DESC, age DESC NULLS LAST) = 1
), stored AS (
    SELECT crid, departure_date, origin_airport, destination_airport, age, destination_country,
           envelop_number, formatted_timestamp
    FROM gold
), differences AS (
    SELECT *, true AS is_new FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM stored)
    UNION ALL
    SELECT *, false FROM (SELECT * FROM stored EXCEPT SELECT * FROM rebuilt)
)
SELECT crid, departure_date, origin_airport, destination_airport,
       CASE WHEN count(*) OVER same_key = 2 THEN 'update' WHEN is_new THEN 'insert' ELSE 'delete' END AS change,
       age, destination_country, envelop_number, formatted_timestamp
FROM differences
WINDOW same_key AS (PARTITION BY crid, departure_date, origin_airport, destination_airport)
QUALIFY is_new OR change = 'delete'

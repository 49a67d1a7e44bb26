-- The terms that the SQL definitions of the queries share, in DuckDB's dialect.
-- A term may use those above it.

-- Delivered records with their travel record and event time.
CREATE VIEW records AS
SELECT
    record_id,
    landed_at,
    "timestamp" AS time_text,
    event.DataElement.travelrecord.envelopNumber AS envelop_number,
    event.DataElement.travelrecord.passengersList AS passengers,
    event.DataElement.travelrecord.productsList AS products,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d\.\d{1,3}Z)?| \d\d:\d\d)')
              AND "timestamp"[12:13] < '24'
         THEN try_cast(rtrim("timestamp", 'Z') AS TIMESTAMP) END AS formatted_timestamp
FROM booking_events;

CREATE VIEW delivered_passengers AS
SELECT record_id, envelop_number, formatted_timestamp,
       p.age, p.category, p.crid, p.passengerType AS passenger_type, p.tattoo, p.uci, p.weight
FROM (SELECT *, unnest(passengers) AS p FROM records);

CREATE VIEW delivered_flights AS
SELECT record_id, envelop_number, formatted_timestamp,
       p.aircraftType AS aircraft_type, p.bookingClass AS booking_class, p.bookingStatus AS booking_status,
       p.flight.operatingAirline AS operating_airline, p.codeshareAgreement AS codeshare_agreement,
       p.flight.departureDate AS departure_date, p.flight.arrivalDate AS arrival_date,
       p.flight.destinationAirport AS destination_airport, p.flight.originAirport AS origin_airport
FROM (SELECT *, unnest(products) AS p FROM records);

-- Each delivered record's own passengers paired with its own legs; a higher recency is newer.
CREATE VIEW delivered_versions AS
SELECT *, row_number() OVER (ORDER BY
    formatted_timestamp, envelop_number, booking_status IS DISTINCT FROM 'CONFIRMED',
    age NULLS FIRST, category NULLS FIRST, passenger_type NULLS FIRST, tattoo NULLS FIRST, uci NULLS FIRST,
    weight NULLS FIRST, aircraft_type NULLS FIRST, booking_class NULLS FIRST, booking_status NULLS FIRST,
    operating_airline NULLS FIRST) AS recency
FROM delivered_passengers JOIN delivered_flights USING (record_id, envelop_number, formatted_timestamp);

-- Raw lines with their JSON object, if they are one, and its travel record and event time.
CREATE VIEW parsed_lines AS
SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d\.\d{1,3}Z)?| \d\d:\d\d)')
              AND time_text[12:13] < '24'
         THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) END AS formatted_timestamp,
    try_cast(regexp_extract(record ->> 'envelopNumber', '^[-+]?\d+$') AS BIGINT) AS envelop_number,
    CASE WHEN json_type(record, 'passengersList') = 'ARRAY' THEN record -> '$.passengersList[*]' END AS passengers,
    CASE WHEN json_type(record, 'productsList') = 'ARRAY' THEN record -> '$.productsList[*]' END AS products
FROM (
    SELECT *, doc ->> 'timestamp' AS time_text, doc -> '$.event.DataElement.travelrecord' AS record
    FROM (
        SELECT *, CASE WHEN regexp_matches(line_text, '^\s*\{') THEN try_cast(line_text AS JSON) END AS doc
        FROM booking_lines
    )
);

CREATE VIEW bronze_lines AS
SELECT * FROM parsed_lines WHERE ends_with(file_name, '.json') AND trim(line_text, ' ') <> '';

-- The non-empty lines of the airport file, split into typed fields.
CREATE VIEW airport_file AS
SELECT
    line_number,
    try_cast(regexp_extract(f[1], '^\s*[-+]?\d+\s*$') AS BIGINT) AS airport_id,
    f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS iata, f[6] AS icao,
    try_cast(regexp_extract(f[7], '^[-+.\deE\s]+$') AS DOUBLE) AS latitude,
    try_cast(regexp_extract(f[8], '^[-+.\deE\s]+$') AS DOUBLE) AS longitude,
    try_cast(regexp_extract(f[9], '^\s*[-+]?\d+\s*$') AS INTEGER) AS altitude,
    try_cast(regexp_extract(f[10], '^[-+.\deE\s]+$') AS DOUBLE) AS utc_offset,
    f[11] AS dst, f[12] AS zone_name, f[13] AS type, f[14] AS source
FROM (
    SELECT line_number, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), '\N')
    ) AS f
    FROM airport_lines
    WHERE line_text <> ''
);

-- The airport that each code stands for.
CREATE VIEW directory AS
SELECT * FROM airports WHERE iata IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id) = 1;

CREATE VIEW airport_zones AS
SELECT iata, zone_name, try_cast(round(utc_offset * 60) AS INTEGER) AS minutes,
    CASE WHEN zone_name IN (SELECT name FROM pg_timezone_names()) THEN 'name'
         WHEN utc_offset BETWEEN -18 AND 18 THEN 'offset'
         ELSE 'default' END AS zone_source
FROM directory;

-- The silver tables with their event time as a UTC clock time.
CREATE VIEW passenger_rows AS
SELECT * REPLACE (make_timestamp(epoch_us(formatted_timestamp)) AS formatted_timestamp) FROM silver_passengers;

CREATE VIEW flight_rows AS
SELECT * REPLACE (make_timestamp(epoch_us(formatted_timestamp)) AS formatted_timestamp) FROM silver_flights;

-- Flight rows with their readable times and their airports.
CREATE VIEW located_flights AS
SELECT f.*,
    CASE WHEN regexp_full_match(departure_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
         THEN try_cast(departure_date[1:19] AS TIMESTAMP) END AS departure,
    CASE WHEN regexp_full_match(arrival_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
         THEN try_cast(arrival_date[1:19] AS TIMESTAMP) END AS arrival,
    o.country AS origin_country,
    d.country AS destination_country,
    o.iata IS NOT NULL AND d.iata IS NOT NULL AS is_listed
FROM flight_rows f
LEFT JOIN directory o ON o.iata = f.origin_airport
LEFT JOIN directory d ON d.iata = f.destination_airport;

-- The versions of all passenger-legs; a higher recency is newer.
CREATE VIEW versions AS
SELECT *,
    dense_rank() OVER (ORDER BY crid, departure_date, origin_airport, destination_airport) AS passenger_leg,
    row_number() OVER (ORDER BY
        formatted_timestamp, envelop_number, booking_status IS DISTINCT FROM 'CONFIRMED',
        age NULLS FIRST, category NULLS FIRST, crid NULLS FIRST, passenger_type NULLS FIRST,
        tattoo NULLS FIRST, uci NULLS FIRST, weight NULLS FIRST, aircraft_type NULLS FIRST,
        booking_class NULLS FIRST, booking_status NULLS FIRST, operating_airline NULLS FIRST,
        codeshare_agreement NULLS FIRST, arrival_date NULLS FIRST) AS recency
FROM (SELECT DISTINCT * FROM passenger_rows)
JOIN (SELECT DISTINCT * FROM located_flights) USING (envelop_number, formatted_timestamp);

CREATE VIEW current_versions AS
SELECT * FROM versions QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg);

CREATE VIEW first_versions AS
SELECT * FROM versions QUALIFY recency = min(recency) OVER (PARTITION BY passenger_leg);

CREATE VIEW confirmed AS
SELECT * FROM current_versions WHERE booking_status = 'CONFIRMED';

CREATE VIEW gold AS
SELECT *,
    timezone('Europe/Amsterdam', timezone('UTC', formatted_timestamp)) AS local_datetime,
    CAST(dayofweek(local_datetime) + 1 AS INTEGER) AS day_of_week,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(local_datetime) % 12 // 3 + 1] AS season
FROM versions
WHERE operating_airline = 'KL' AND origin_country = 'Netherlands'
    AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
QUALIFY recency = max(recency) OVER (PARTITION BY passenger_leg) AND booking_status = 'CONFIRMED';

-- Each customer's flown legs in order, and whether each continues the one before it.
CREATE VIEW itineraries AS
SELECT *,
    lag(operating_airline) OVER trip AS previous_airline,
    epoch(departure - lag(arrival) OVER trip) / 60 AS layover_minutes,
    coalesce(origin_airport = lag(destination_airport) OVER trip
             AND destination_airport <> lag(origin_airport) OVER trip
             AND layover_minutes BETWEEN 0 AND 24 * 60, false) AS connects
FROM confirmed
WHERE crid <> '' AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND arrival > departure
WINDOW trip AS (PARTITION BY crid ORDER BY departure, origin_airport, destination_airport);

-- Confirmed passengers per route between two different listed airports.
CREATE VIEW routes AS
SELECT origin_airport, destination_airport, origin_country, count(*) AS num_passengers
FROM confirmed
WHERE is_listed AND origin_airport <> destination_airport
GROUP BY ALL;

-- The country statistics once the raw booking files and the airport file have been loaded.
CREATE VIEW loaded_country_stats AS
WITH all_passengers AS (
    SELECT envelop_number, formatted_timestamp, crid, age FROM passenger_rows
    UNION
    SELECT envelop_number, formatted_timestamp, p ->> 'crid',
           try_cast(regexp_extract(p ->> 'age', '^[-+]?\d+$') AS BIGINT)
    FROM (SELECT *, unnest(passengers) AS p FROM bronze_lines)
), all_flights AS (
    SELECT envelop_number, formatted_timestamp, booking_status, operating_airline,
           departure_date, origin_airport, destination_airport
    FROM flight_rows
    UNION
    SELECT envelop_number, formatted_timestamp, p ->> 'bookingStatus', p ->> '$.flight.operatingAirline',
           p ->> '$.flight.departureDate', p ->> '$.flight.originAirport', p ->> '$.flight.destinationAirport'
    FROM (SELECT *, unnest(products) AS p FROM bronze_lines)
), countries AS (
    SELECT iata, country FROM airport_file WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id, line_number DESC) = 1
), newest AS (
    SELECT booking_status, age, d.country AS destination_country
    FROM all_passengers
    JOIN all_flights USING (envelop_number, formatted_timestamp)
    JOIN countries o ON o.iata = origin_airport
    LEFT JOIN countries d ON d.iata = destination_airport
    WHERE operating_airline = 'KL' AND o.country = 'Netherlands'
        AND formatted_timestamp BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY crid, departure_date, origin_airport, destination_airport
        ORDER BY formatted_timestamp DESC, envelop_number DESC,
                 booking_status IS DISTINCT FROM 'CONFIRMED' DESC, age DESC NULLS LAST) = 1
)
SELECT destination_country, count(*) FILTER (age >= 18) AS num_adults,
       count(*) FILTER (age < 18) AS num_children, avg(age) AS avg_age
FROM newest
WHERE booking_status = 'CONFIRMED' AND age IS NOT NULL
GROUP BY ALL;

-- Confirmed passenger-legs that the last envelope of their uci does not list.
CREATE VIEW stale AS
SELECT c.*, e.envelop_number AS last_envelope, e.formatted_timestamp AS last_envelope_at
FROM confirmed c
JOIN (SELECT * FROM versions WHERE uci <> '' QUALIFY recency = max(recency) OVER (PARTITION BY uci)) e USING (uci)
WHERE NOT EXISTS (
    SELECT 1 FROM flight_rows f
    WHERE f.envelop_number = e.envelop_number AND f.formatted_timestamp = e.formatted_timestamp
        AND f.departure_date IS NOT DISTINCT FROM c.departure_date
        AND f.origin_airport IS NOT DISTINCT FROM c.origin_airport
        AND f.destination_airport IS NOT DISTINCT FROM c.destination_airport
);

WITH passenger_counts AS (
    SELECT 'passengers' AS table_name, count(*) AS num_rows,
           count(*) FILTER (envelop_number IS NULL OR formatted_timestamp IS NULL) AS no_key,
           count(*) FILTER (coalesce(crid, '') = '') AS no_crid,
           count(*) FILTER (age IS NULL) AS no_age,
           count(*) FILTER (age < 0 OR age > 120) AS age_range
    FROM passenger_rows
), flight_counts AS (
    SELECT 'flights' AS table_name, count(*) AS num_rows,
           count(*) FILTER (envelop_number IS NULL OR formatted_timestamp IS NULL) AS no_key,
           count(*) FILTER ((regexp_full_match(origin_airport, '[A-Z]{3}')
                             AND regexp_full_match(destination_airport, '[A-Z]{3}')) IS NOT TRUE) AS bad_code,
           count(*) FILTER (departure IS NULL) AS bad_departure,
           count(*) FILTER (arrival < departure) AS arrival_first,
           count(*) FILTER (coalesce(booking_status, '') NOT IN ('CONFIRMED', 'CANCELLED', 'WAITLISTED', 'REQUESTED'))
               AS bad_status
    FROM located_flights
)
SELECT table_name, rule, num_rows, num_failed
FROM passenger_counts UNPIVOT (num_failed FOR rule IN (no_key, no_crid, no_age, age_range))
UNION ALL
SELECT table_name, rule, num_rows, num_failed
FROM flight_counts UNPIVOT (num_failed FOR rule IN (no_key, bad_code, bad_departure, arrival_first, bad_status))

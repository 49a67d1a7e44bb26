WITH marked AS (
    SELECT *, row_number() OVER history = 1 OR booking_status IS DISTINCT FROM lag(booking_status) OVER history
        AS starts_run
    FROM versions
    WINDOW history AS (PARTITION BY passenger_leg ORDER BY recency)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY passenger_leg ORDER BY recency) AS run FROM marked
)
SELECT crid, departure_date, origin_airport, destination_airport, CAST(run AS INTEGER) AS run_number,
       booking_status, min(formatted_timestamp) AS valid_from,
       lead(min(formatted_timestamp)) OVER (PARTITION BY passenger_leg ORDER BY run) AS valid_to,
       count(*) AS num_versions
FROM numbered
GROUP BY passenger_leg, crid, departure_date, origin_airport, destination_airport, run, booking_status

WITH activity AS (
    SELECT crid, min(formatted_timestamp) AS first_seen, max(formatted_timestamp) AS last_seen
    FROM versions
    WHERE crid <> ''
    GROUP BY ALL
), favourites AS (
    SELECT crid, destination_airport AS favourite_destination
    FROM confirmed
    WHERE destination_airport IS NOT NULL
    GROUP BY crid, destination_airport
    QUALIFY row_number() OVER (PARTITION BY crid ORDER BY count(*) DESC, destination_airport) = 1
)
SELECT crid, first_seen, last_seen, count(*) AS num_legs,
       count(*) FILTER (booking_status = 'CONFIRMED') AS num_confirmed,
       count(*) FILTER (booking_status = 'CANCELLED') AS num_cancelled,
       count(DISTINCT destination_country) FILTER (booking_status = 'CONFIRMED') AS num_countries,
       favourite_destination
FROM current_versions JOIN activity USING (crid) LEFT JOIN favourites USING (crid)
GROUP BY ALL

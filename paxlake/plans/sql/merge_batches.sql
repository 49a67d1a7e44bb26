SELECT * EXCLUDE (is_delivered), bool_and(is_delivered) AS is_new
FROM (
    SELECT *, false AS is_delivered FROM flight_rows
    UNION ALL
    SELECT * EXCLUDE (record_id), true FROM delivered_flights
)
GROUP BY ALL

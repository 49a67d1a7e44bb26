SELECT attribute, old_value, new_value, count(*) AS num_changes, count(DISTINCT passenger_leg) AS num_passenger_legs
FROM (
    SELECT passenger_leg, attribute, new_value,
           lag(new_value) OVER (PARTITION BY passenger_leg, attribute ORDER BY recency) AS old_value
    FROM versions UNPIVOT (new_value FOR attribute IN (operating_airline, booking_class, aircraft_type))
)
WHERE old_value <> new_value
GROUP BY ALL

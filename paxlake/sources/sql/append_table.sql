SELECT * FROM passenger_rows
UNION ALL
SELECT * EXCLUDE (record_id) FROM delivered_passengers

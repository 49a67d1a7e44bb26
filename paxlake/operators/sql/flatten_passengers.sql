SELECT * EXCLUDE (record_id) FROM delivered_passengers

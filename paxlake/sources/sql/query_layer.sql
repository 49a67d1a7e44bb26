SELECT
    strftime(formatted_timestamp, '%Y-%m') AS event_month,
    count(*) AS num_records,
    count(*) FILTER (envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL) AS num_keyed,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM flight_rows f
        WHERE f.envelop_number = r.envelop_number AND f.formatted_timestamp = r.formatted_timestamp
    )) AS num_already_loaded
FROM records r
GROUP BY 1

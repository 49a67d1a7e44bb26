WITH delivered AS (
    SELECT 'passengers' AS table_name, record_id, envelop_number, formatted_timestamp FROM delivered_passengers
    UNION ALL
    SELECT 'flights', record_id, envelop_number, formatted_timestamp FROM delivered_flights
)
SELECT table_name, coalesce(strftime(d.formatted_timestamp, '%Y-%m'), 'unknown') AS event_month,
       count(DISTINCT date_trunc('week', make_timestamp(epoch_us(landed_at)))) AS num_loads, count(*) AS num_rows,
       count(DISTINCT (d.envelop_number, d.formatted_timestamp))
           FILTER (d.envelop_number IS NOT NULL AND d.formatted_timestamp IS NOT NULL) AS num_envelopes
FROM delivered d JOIN records USING (record_id)
GROUP BY ALL

WITH delays AS (
    SELECT CAST(make_timestamp(epoch_us(landed_at)) AS DATE) AS landed_date,
           (epoch_us(landed_at) - epoch_us(formatted_timestamp)) / 1e6 AS delay,
           envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL AND row_number() OVER (
               PARTITION BY envelop_number, formatted_timestamp ORDER BY landed_at, record_id) > 1 AS is_redelivered
    FROM records
), ranked AS (
    SELECT *, 100 * count(delay) OVER (PARTITION BY landed_date ORDER BY delay)
              >= 95 * count(delay) OVER (PARTITION BY landed_date) AS covers_most
    FROM delays
)
SELECT landed_date, count(*) AS num_records, count(*) FILTER (is_redelivered) AS num_redelivered,
       count(*) FILTER (delay IS NULL) AS num_untimed, count(*) FILTER (delay < 0) AS num_early,
       count(*) FILTER (delay > 86400) AS num_late, min(delay) FILTER (covers_most) AS p95_delay
FROM ranked
GROUP BY ALL

SELECT record_id, make_timestamp(landed) AS landed_at, formatted_timestamp,
       max(formatted_timestamp) FILTER (epoch_us(formatted_timestamp) <= landed) OVER (
           ORDER BY landed RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
FROM (SELECT record_id, epoch_us(landed_at) AS landed, formatted_timestamp FROM records)
QUALIFY formatted_timestamp < high_mark - INTERVAL 24 HOURS

WITH counts AS (
    SELECT origin_country, CAST(formatted_timestamp AS DATE) AS event_date, count(*) AS booked
    FROM first_versions
    WHERE origin_country IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT origin_country, DATE '2019-01-01' + CAST(unnest(range(-28, 365)) AS INTEGER) AS event_date
    FROM (SELECT DISTINCT origin_country FROM counts)
), compared AS (
    SELECT origin_country, event_date, coalesce(booked, 0) AS num_new,
           median(coalesce(booked, 0)) OVER (
               PARTITION BY origin_country ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counts USING (origin_country, event_date)
)
SELECT *, num_new >= 10 AND num_new > 3 * baseline AS is_spike FROM compared WHERE year(event_date) = 2019

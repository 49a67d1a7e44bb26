WITH active AS (
    SELECT DISTINCT crid, date_trunc('month', formatted_timestamp) AS booked FROM first_versions WHERE crid <> ''
), members AS (
    SELECT crid, min(booked) AS cohort, count(*) OVER (PARTITION BY min(booked)) AS cohort_size
    FROM active
    GROUP BY crid
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, booked) AS INTEGER) AS months_later,
       count(*) AS num_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (crid)
GROUP BY cohort, booked, cohort_size

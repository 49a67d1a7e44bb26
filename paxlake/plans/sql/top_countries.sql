SELECT season, day_of_week,
       CAST(row_number() OVER (PARTITION BY season, day_of_week ORDER BY count(*) DESC, destination_country)
            AS INTEGER) AS country_rank,
       destination_country, count(*) AS num_passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY season, day_of_week) AS share
FROM gold
WHERE destination_country IS NOT NULL
GROUP BY season, day_of_week, destination_country
QUALIFY country_rank <= 5

SELECT CAST(grouping(destination_country, day_of_week, season) AS INTEGER) AS subtotal_level,
       destination_country, day_of_week, season,
       count(*) AS num_passengers, count(DISTINCT nullif(crid, '')) AS num_customers
FROM gold
GROUP BY CUBE (destination_country, day_of_week, season)
HAVING count(*) > 0

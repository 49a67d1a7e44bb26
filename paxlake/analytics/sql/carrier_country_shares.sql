SELECT origin_country, destination_country, operating_airline, count(*) AS num_passengers,
       count(codeshare_agreement) AS num_codeshare,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_country, destination_country) AS share
FROM confirmed
GROUP BY 1, 2, 3

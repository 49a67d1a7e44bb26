SELECT envelop_number, formatted_timestamp, CAST(len(passengers) AS INTEGER) AS num_passengers,
       CAST(len(products) AS INTEGER) AS num_legs
FROM (SELECT DISTINCT envelop_number, formatted_timestamp, passengers, products FROM records)
WHERE envelop_number IS NOT NULL AND formatted_timestamp IS NOT NULL

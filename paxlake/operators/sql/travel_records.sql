SELECT envelop_number, formatted_timestamp, CAST(len(passengers) AS INTEGER) AS num_passengers,
       CAST(len(products) AS INTEGER) AS num_legs, count(*) AS num_copies
FROM records
GROUP BY envelop_number, formatted_timestamp, passengers, products

SELECT record_id, envelop_number, CAST(len(passengers) AS INTEGER) AS num_passengers,
       list_max(list_transform(passengers, lambda p: p.age)) AS oldest_age,
       products[1].flight.originAirport AS first_origin
FROM records

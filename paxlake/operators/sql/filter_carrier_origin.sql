SELECT f.*, country AS origin_country
FROM flight_rows f JOIN directory ON iata = origin_airport
WHERE operating_airline = 'KL' AND country = 'Netherlands'

SELECT * FROM passenger_rows WHERE age IS NOT NULL

SELECT DISTINCT * FROM passenger_rows

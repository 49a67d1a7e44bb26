SELECT * FROM passenger_rows

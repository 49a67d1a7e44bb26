SELECT * FROM passenger_rows JOIN flight_rows USING (envelop_number, formatted_timestamp)

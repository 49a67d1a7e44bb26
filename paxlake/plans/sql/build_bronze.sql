SELECT file_name, doc IS NULL AS is_corrupt, time_text AS timestamp_text, formatted_timestamp, envelop_number,
       CAST(len(passengers) AS INTEGER) AS num_passengers, CAST(len(products) AS INTEGER) AS num_legs
FROM bronze_lines

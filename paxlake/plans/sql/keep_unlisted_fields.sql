SELECT file_name, envelop_number, formatted_timestamp,
       record ->> '$.soldVia.outlet' AS outlet, try_cast(record ->> '$.soldVia.assisted' AS BOOLEAN) AS assisted,
       record ->> 'remarks' AS remarks,
       coalesce(list_sum([json_array_length(p, 'seatWishes') FOR p IN passengers]), 0)::BIGINT AS num_seat_wishes
FROM bronze_lines
WHERE json_type(record) = 'OBJECT'

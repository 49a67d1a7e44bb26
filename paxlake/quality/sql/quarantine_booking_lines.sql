SELECT line_id, file_name,
    CASE WHEN NOT ends_with(file_name, '.json') THEN 'skipped_file'
         WHEN trim(line_text, ' ') = '' THEN 'blank'
         WHEN doc IS NULL THEN 'malformed'
         WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'no_travel_record'
         WHEN formatted_timestamp IS NULL THEN 'bad_time'
         WHEN envelop_number IS NULL THEN 'no_envelope_number'
         WHEN coalesce(len(passengers), 0) = 0 THEN 'no_passengers'
         WHEN coalesce(len(products), 0) = 0 THEN 'no_legs'
         ELSE 'ok' END AS verdict
FROM parsed_lines

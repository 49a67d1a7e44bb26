SELECT
    record_id,
    CASE WHEN time_text IS NULL THEN 'missing'
         WHEN formatted_timestamp IS NULL THEN 'unreadable'
         WHEN time_text LIKE '%Z' THEN 'millis'
         WHEN time_text LIKE '%T%' THEN 'minute_t'
         ELSE 'minute_space' END AS time_form,
    formatted_timestamp
FROM records

WITH used AS (
    SELECT code, count(*) FILTER (role = 'origin_airport') AS num_as_origin,
           count(*) FILTER (role = 'destination_airport') AS num_as_destination
    FROM flight_rows UNPIVOT (code FOR role IN (origin_airport, destination_airport))
    GROUP BY code
), judged AS (
    SELECT *,
        CASE WHEN (SELECT count(*) FROM airports WHERE iata = code) > 1 THEN 'ambiguous'
             WHEN code IN (SELECT iata FROM airports WHERE country IS NULL) THEN 'no_country'
             WHEN code IN (SELECT iata FROM airports) THEN NULL
             WHEN upper(trim(code, ' ')) IN (SELECT iata FROM airports) THEN 'misspelt'
             ELSE 'unlisted' END AS problem
    FROM used
)
SELECT code, problem, CASE WHEN problem = 'misspelt' THEN upper(trim(code, ' ')) END AS suggested_code,
       num_as_origin, num_as_destination
FROM judged
WHERE problem IS NOT NULL

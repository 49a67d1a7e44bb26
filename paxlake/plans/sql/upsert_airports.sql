WITH edition AS (
    SELECT * EXCLUDE (line_number) FROM airport_file WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY line_number DESC) = 1
)
SELECT *,
    CASE WHEN airport_id NOT IN (SELECT airport_id FROM airports) THEN 'insert'
         WHEN airport_id IN (SELECT airport_id FROM (FROM edition INTERSECT FROM airports)) THEN 'unchanged'
         ELSE 'update' END AS change
FROM edition
UNION ALL
SELECT *, 'absent' FROM airports WHERE airport_id NOT IN (SELECT airport_id FROM edition)

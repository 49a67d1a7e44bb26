WITH nodes AS (
    SELECT line_id, formatted_timestamp,
           replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(node.type) END AS json_type
    FROM bronze_lines, json_tree(doc) AS node
    WHERE node.fullkey <> '$'
)
SELECT path, json_type, count(*) AS num_values, count(DISTINCT line_id) AS num_lines,
       min(formatted_timestamp) AS first_seen
FROM nodes
GROUP BY ALL

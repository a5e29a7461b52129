-- The top-level field names of the payloads by JSON kind.
WITH fields AS (
    SELECT received_at, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS json_type
    FROM parsed_messages
)
SELECT field,
       CASE WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type) END AS kind,
       field IN ('timestamp', 'id', 'antenna_id', 'bytes', 'app') AS declared,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY ALL

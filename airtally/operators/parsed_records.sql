-- Every record of both recordings with its payload as JSON, if that is an object, and the five event fields.
WITH decoded AS (
    SELECT partition_no, offset_no, make_timestamp(epoch_us(received_at)) AS received_at, value, drifting,
           try(decode(value)) AS text
    FROM (SELECT *, false AS drifting FROM device_messages UNION ALL SELECT *, true FROM drift_messages)
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS payload
    FROM decoded
), timed AS (
    SELECT *, payload ->> '$.timestamp' AS stated,
           CASE
               WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try(make_timestamp(stated::BIGINT * 1000000))
               WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN make_timestamp(epoch_us(try_cast(stated AS TIMESTAMPTZ)))
               WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(stated AS TIMESTAMP)
           END AS instant
    FROM objects
)
SELECT partition_no, offset_no, received_at, value, drifting, payload,
       CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN instant END AS "timestamp",
       payload ->> '$.id' AS id,
       payload ->> '$.antenna_id' AS antenna_id,
       CASE WHEN json_type(payload, '$.bytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.bytes' AS BIGINT) END AS bytes,
       payload ->> '$.app' AS app
FROM timed

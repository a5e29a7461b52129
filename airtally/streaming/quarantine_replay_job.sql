-- The quarantined messages, read again with a single-object array unwrapped and quoted or millisecond times taken.
WITH held AS (
    SELECT partition_no, offset_no, reason, payload,
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text
    FROM quarantine_messages JOIN parsed_messages USING (partition_no, offset_no)
), unwrapped AS (
    SELECT * REPLACE (
        CASE WHEN json_array_length(text) = 1 AND json_type(text, '$[0]') = 'OBJECT' THEN text ->> '$[0]'
             ELSE payload END AS payload)
    FROM held
), numbered AS (
    SELECT *, payload ->> '$.timestamp' AS stated,
           CASE WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(stated, '[0-9]+')
                THEN try_cast(stated AS BIGINT) END AS number
    FROM unwrapped
), timed AS (
    SELECT *,
           CASE
               WHEN number > 253402300799 THEN try(make_timestamp(number * 1000))
               WHEN number IS NOT NULL THEN try(make_timestamp(number * 1000000))
               WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN make_timestamp(epoch_us(try_cast(stated AS TIMESTAMPTZ)))
               WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(stated AS TIMESTAMP)
           END AS instant,
           CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN instant END AS "timestamp", payload ->> '$.id' AS id
    FROM numbered
)
SELECT partition_no, offset_no, reason, "timestamp" IS NOT NULL AND id IS NOT NULL AS released, "timestamp", id,
       payload ->> '$.antenna_id' AS antenna_id,
       CASE WHEN json_type(payload, '$.bytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.bytes' AS BIGINT) END AS bytes,
       payload ->> '$.app' AS app
FROM timed

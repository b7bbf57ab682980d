-- Strict decode of every message: accepted when the five texts are JSON strings and value is a JSON
-- number, NaN, or a string holding a decimal number.
SELECT topic, "partition", "offset", broker_timestamp, sensor_id, sensor_type, location, unit, "timestamp", value,
       coalesce(ok AND texts_ok AND value IS NOT NULL, false) AS accepted
FROM (
    SELECT *,
           json_type(t, '$.sensor_id') = 'VARCHAR' AND json_type(t, '$.sensor_type') = 'VARCHAR'
           AND json_type(t, '$.location') = 'VARCHAR' AND json_type(t, '$.unit') = 'VARCHAR'
           AND json_type(t, '$.timestamp') = 'VARCHAR' AS texts_ok,
           json_extract_string(t, '$.sensor_id') AS sensor_id,
           json_extract_string(t, '$.sensor_type') AS sensor_type,
           json_extract_string(t, '$.location') AS location,
           json_extract_string(t, '$.unit') AS unit,
           json_extract_string(t, '$.timestamp') AS "timestamp",
           CASE WHEN json_type(t, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.value') AS DOUBLE)
                WHEN json_type(t, '$.value') = 'VARCHAR' AND json_extract_string(t, '$.value') = '__bare_nan__'
                     THEN CAST('NaN' AS DOUBLE)
                WHEN json_type(t, '$.value') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(t, '$.value'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     THEN CAST(json_extract_string(t, '$.value') AS DOUBLE) END AS value
    FROM (
        SELECT topic, "partition", "offset", broker_timestamp, CASE WHEN ok THEN raw END AS t, ok
        FROM (
            SELECT *, coalesce(json_valid(raw) AND starts_with(ltrim(raw), '{'), false) AS ok
            FROM (SELECT topic, "partition", "offset", "timestamp" AS broker_timestamp,
                         regexp_replace(decode("value"), '("value"\s*:\s*)NaN', '\1"__bare_nan__"') AS raw
                  FROM sensor_messages)
        )
    )
)

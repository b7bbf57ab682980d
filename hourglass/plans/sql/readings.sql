-- Leniently decoded readings of every sensor_messages row, in DuckDB SQL.
-- DuckDB rejects the bare token NaN as JSON, so it is first replaced by a
-- marker string in the value field, and turned back into NaN afterwards.
SELECT
    "partition", "offset", broker_timestamp,
    json_extract_string(t, '$.sensor_id') AS sensor_id,
    json_extract_string(t, '$.sensor_type') AS sensor_type,
    json_extract_string(t, '$.location') AS location,
    CASE WHEN json_type(t, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.value') AS DOUBLE)
             WHEN json_type(t, '$.value') = 'VARCHAR' AND json_extract_string(t, '$.value') = '__bare_nan__'
                  THEN CAST('NaN' AS DOUBLE) END AS value,
    json_extract_string(t, '$.unit') AS unit,
    json_extract_string(t, '$.timestamp') AS "timestamp",
    CASE WHEN json_type(t, '$.seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.seq') AS BIGINT) END AS seq,
    ok AS is_object
FROM (
    SELECT "partition", "offset", broker_timestamp, CASE WHEN ok THEN raw END AS t, ok
    FROM (
    SELECT *, coalesce(json_valid(raw) AND starts_with(ltrim(raw), '{'), false) AS ok
    FROM (
        SELECT "partition", "offset", "timestamp" AS broker_timestamp,
               regexp_replace(decode("value"), '("value"\s*:\s*)NaN', '\1"__bare_nan__"') AS raw
        FROM sensor_messages
    )
    )
)

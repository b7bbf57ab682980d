-- One status row per readable document; missing numbers 0, missing status UNKNOWN.
SELECT snapshot_id, coalesce(json_extract_string(b, '$.status'), 'UNKNOWN') AS status,
       coalesce(json_extract_string(b, '$.cores')::BIGINT, 0) AS total_cores,
       coalesce(json_extract_string(b, '$.coresused')::BIGINT, 0) AS used_cores,
       coalesce(json_extract_string(b, '$.memory')::BIGINT, 0) AS total_memory,
       coalesce(json_extract_string(b, '$.memoryused')::BIGINT, 0) AS used_memory,
       coalesce(json_array_length(b, '$.workers'), 0)::BIGINT AS worker_count,
       coalesce(json_array_length(b, '$.activeapps'), 0)::BIGINT AS active_app_count
FROM ({snapshots}) WHERE ok

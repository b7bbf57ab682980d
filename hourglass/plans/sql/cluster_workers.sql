-- Complete workers (all six fields present and non-null).
SELECT * FROM (
    SELECT snapshot_id, json_extract_string(w, '$.id') AS id, json_extract_string(w, '$.host') AS host,
           json_extract_string(w, '$.port')::BIGINT AS port, json_extract_string(w, '$.cores')::BIGINT AS cores,
           json_extract_string(w, '$.memory')::BIGINT AS memory, json_extract_string(w, '$.state') AS state
    FROM ({worker_elements})
) WHERE id IS NOT NULL AND host IS NOT NULL AND port IS NOT NULL AND cores IS NOT NULL AND memory IS NOT NULL
    AND state IS NOT NULL

-- Active then completed application entries with id and name, list defaults applied.
SELECT snapshot_id, master_url, polled_at, list_rank, pos,
       json_extract_string(a, '$.id') AS id, json_extract_string(a, '$.name') AS name,
       coalesce(json_extract_string(a, '$.state'), default_state) AS state,
       coalesce(json_extract_string(a, '$.cores')::BIGINT, 0) AS cores,
       coalesce(json_extract_string(a, '$.memoryperslave')::BIGINT, 0) AS memory_per_executor,
       json_extract_string(a, '$.starttime')::BIGINT AS submitted_time
FROM (
    SELECT snapshot_id, master_url, polled_at, 0 AS list_rank, 'RUNNING' AS default_state, pos,
           json_extract(b, '$.activeapps[' || pos || ']') AS a
    FROM (SELECT *, unnest(range(coalesce(json_array_length(b, '$.activeapps'), 0)::BIGINT)) AS pos FROM ({snapshots}) WHERE ok)
    UNION ALL
    SELECT snapshot_id, master_url, polled_at, 1, 'FINISHED', pos, json_extract(b, '$.completedapps[' || pos || ']')
    FROM (SELECT *, unnest(range(coalesce(json_array_length(b, '$.completedapps'), 0)::BIGINT)) AS pos FROM ({snapshots}) WHERE ok)
) WHERE json_extract_string(a, '$.id') IS NOT NULL AND json_extract_string(a, '$.name') IS NOT NULL

-- Every workers element of every readable document, with its position.
SELECT snapshot_id, pos, json_extract(b, '$.workers[' || pos || ']') AS w
FROM (SELECT snapshot_id, b, unnest(range(coalesce(json_array_length(b, '$.workers'), 0)::BIGINT)) AS pos FROM ({snapshots}) WHERE ok)

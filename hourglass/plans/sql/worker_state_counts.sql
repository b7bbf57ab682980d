-- Workers per document and state, complete or not.
SELECT snapshot_id, json_extract_string(w, '$.state') AS state, count(*) AS worker_count
FROM ({worker_elements}) GROUP BY ALL

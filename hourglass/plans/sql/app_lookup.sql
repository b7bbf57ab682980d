-- Per document and app id, the first entry: active list first, then list position.
SELECT snapshot_id, id, name, state, cores, memory_per_executor, submitted_time FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, id ORDER BY list_rank, pos) AS rn FROM ({app_elements})
) WHERE rn = 1

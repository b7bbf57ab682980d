-- Active applications of every readable document.
SELECT snapshot_id, id, name, state, cores, memory_per_executor, submitted_time FROM ({app_elements}) WHERE list_rank = 0

-- Applications of every readable document, active and completed, without de-duplication.
SELECT snapshot_id, id, name, state, cores, memory_per_executor, submitted_time FROM ({app_elements})

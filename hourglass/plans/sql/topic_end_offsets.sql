-- End offset and distinct offsets per topic partition.
SELECT topic, "partition", max("offset") + 1 AS end_offset, count(DISTINCT "offset") AS message_count
FROM sensor_messages GROUP BY ALL

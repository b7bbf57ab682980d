-- The five messages with the smallest (partition, offset), decoded as text.
SELECT "partition", "offset", decode("key") AS "key", decode("value") AS "value", "timestamp"
FROM sensor_messages ORDER BY "partition", "offset" LIMIT 5

-- (key, value) byte pairs delivered more than once.
SELECT decode("key") AS "key", decode("value") AS "value", count(*) AS copies,
       count(DISTINCT ["partition"::BIGINT, "offset"]) AS distinct_offsets
FROM sensor_messages WHERE "value" IS NOT NULL AND octet_length("value") > 0
GROUP BY "key", "value" HAVING count(*) >= 2

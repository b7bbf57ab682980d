-- Payload time text and its UTC instant; text not in ISO-8601 form with a zone gives null.
SELECT "partition", "offset", "timestamp" AS timestamp_text,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
FROM ({readings})

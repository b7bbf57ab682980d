-- Per partition and broker hour: messages, unreadable payloads, null and NaN values, bad times, strict rejects.
WITH lenient AS (
    SELECT "partition", to_timestamp(floor(epoch(broker_timestamp) / 3600) * 3600) AS window_start,
           count(*) AS message_count,
           count(*) FILTER (WHERE NOT is_object) AS unreadable_count,
           count(*) FILTER (WHERE is_object AND value IS NULL) AS null_value_count,
           count(*) FILTER (WHERE is_object AND isnan(value)) AS nan_value_count,
           count(*) FILTER (WHERE is_object AND (CASE WHEN regexp_full_match("timestamp",
               '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
               THEN try_cast("timestamp" AS TIMESTAMPTZ) END) IS NULL) AS bad_time_count
    FROM ({readings}) GROUP BY ALL
), strict AS (
    SELECT "partition", to_timestamp(floor(epoch(broker_timestamp) / 3600) * 3600) AS window_start,
           count(*) FILTER (WHERE NOT accepted) AS rejected_count
    FROM ({strict}) GROUP BY ALL
)
SELECT l.*, s.rejected_count FROM lenient l JOIN strict s USING ("partition", window_start)

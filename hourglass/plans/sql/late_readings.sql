-- Readings whose UTC event day is before their broker day.
SELECT "partition", "offset", sensor_id, event_time, broker_timestamp,
       (epoch_us(broker_timestamp) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                   THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM ({readings})
)
WHERE event_time IS NOT NULL
  AND CAST(timezone('UTC', event_time) AS DATE) < CAST(timezone('UTC', broker_timestamp) AS DATE)

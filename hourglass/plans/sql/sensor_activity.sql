-- Per sensor in the roster or in the payloads: messages and first / last event time.
WITH sent AS (
    SELECT sensor_id, count(*) AS message_count,
           min(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                    THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS first_event_time,
           max(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                    THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS last_event_time
    FROM ({readings}) WHERE sensor_id IS NOT NULL AND sensor_id <> '' GROUP BY sensor_id
)
SELECT coalesce(s.sensor_id, m.sensor_id) AS sensor_id, s.sensor_id IS NOT NULL AS in_roster, s.sensor_type, s.location,
       coalesce(m.message_count, 0) AS message_count, m.first_event_time, m.last_event_time
FROM sensor_roster s FULL OUTER JOIN sent m ON s.sensor_id = m.sensor_id

-- Alerts per UTC hour of the reading's time text, sensor and direction.
SELECT to_timestamp(floor(epoch(t) / 3600) * 3600) AS window_start, sensor_id,
       CASE WHEN value < normal_min THEN 'LOW' ELSE 'HIGH' END AS alert_type, count(*) AS alert_count
FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                   THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS t
    FROM ({filter_anomalies})
) WHERE t IS NOT NULL GROUP BY ALL

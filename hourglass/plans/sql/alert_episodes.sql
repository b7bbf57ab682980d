-- Runs of consecutive readings beyond the same bound, per sensor and type.
SELECT sensor_id, sensor_type, side AS alert_type, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS alert_count, CASE WHEN side = 'LOW' THEN min(value) ELSE max(value) END AS peak_value,
       max(place) = any_value(places) AS still_open
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY sensor_id, sensor_type, side ORDER BY place) AS run,
           max(place) OVER (PARTITION BY sensor_id, sensor_type) AS places
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY event_time, topic, "partition", "offset") AS place
        FROM (
            SELECT r.*, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                      THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time,
                   CASE WHEN value < normal_min THEN 'LOW' WHEN value > normal_max THEN 'HIGH' ELSE 'NORMAL' END AS side
            FROM ({strict}) r JOIN type_bands b USING (sensor_type) WHERE accepted AND NOT isnan(value)
        ) WHERE event_time IS NOT NULL
    )
)
WHERE side <> 'NORMAL' GROUP BY sensor_id, sensor_type, side, run

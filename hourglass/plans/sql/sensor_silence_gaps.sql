-- The widest gap between neighbouring distinct event times of each sensor, the earliest of equals.
SELECT sensor_id, best.before AS gap_start, best.event_time AS gap_end,
       (epoch_us(best.event_time) - epoch_us(best.before)) / 1000000.0 AS gap_seconds
FROM (
    SELECT sensor_id, arg_max({'before': before, 'event_time': event_time}, epoch_us(event_time) - epoch_us(before) ORDER BY event_time) AS best
    FROM (
        SELECT sensor_id, event_time, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS before
        FROM (SELECT DISTINCT sensor_id, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                      THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
              FROM ({readings}) WHERE sensor_id <> '')
        WHERE event_time IS NOT NULL
    )
    GROUP BY sensor_id
)

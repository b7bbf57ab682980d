-- One-line alert texts with two decimals.
SELECT "partition", "offset",
       printf('ALERT[%s] %s: %.2f %s (threshold: %.2f) at %s',
              CASE WHEN value < normal_min THEN 'LOW' ELSE 'HIGH' END, sensor_id, value, unit,
              CASE WHEN value < normal_min THEN normal_min ELSE normal_max END, location) AS alert_text
FROM ({filter_anomalies})

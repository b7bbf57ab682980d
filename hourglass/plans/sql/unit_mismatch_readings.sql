-- (type, unit) pairs of band-eligible readings whose unit differs from the band's unit.
SELECT l.sensor_type, l.unit, b.unit AS expected_unit, count(*) AS reading_count
FROM ({threshold_lookup}) l JOIN type_bands b ON l.sensor_type = b.sensor_type
WHERE l.unit <> b.unit GROUP BY ALL

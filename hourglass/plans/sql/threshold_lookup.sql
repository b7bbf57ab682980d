-- Accepted strict readings with their type's normal band (exact type match).
SELECT r.sensor_id, r.sensor_type, r.location, r.value, r.unit, r."timestamp", r."partition", r."offset",
       b.normal_min, b.normal_max
FROM ({strict}) r JOIN type_bands b ON r.sensor_type = b.sensor_type
WHERE r.accepted

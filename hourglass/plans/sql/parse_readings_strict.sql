-- Accepted strict readings with their partition and offset.
SELECT sensor_id, sensor_type, location, value, unit, "timestamp", "partition", "offset"
FROM ({strict}) WHERE accepted

-- Every message decoded leniently: six reading fields plus broker time.
SELECT sensor_id, sensor_type, location, value, unit, "timestamp", broker_timestamp FROM ({readings})

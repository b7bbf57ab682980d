-- Series-hours with readings in two or more daily batches: batches, total and last-batch counts.
SELECT window_start, sensor_id, sensor_type, location, count(*) AS batch_count, sum(n)::BIGINT AS total_count,
       arg_max(n, batch_date) AS kept_count
FROM (
    SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, sensor_id, sensor_type, location,
           CAST(timezone('UTC', broker_timestamp) AS DATE) AS batch_date, count(*) AS n
    FROM ({series}) WHERE sensor_id IS NOT NULL AND sensor_type IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL HAVING count(*) >= 2

-- Messages per daily micro-batch (UTC date of broker time).
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date, count(*) AS record_count
FROM sensor_messages GROUP BY ALL

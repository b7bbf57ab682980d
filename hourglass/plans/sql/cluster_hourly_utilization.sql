-- Per master and UTC polling hour: snapshots, mean and peak used cores, mean used memory, mean core share.
SELECT s.master_url, to_timestamp(floor(epoch(s.polled_at) / 3600) * 3600) AS window_start, count(*) AS snapshot_count,
       avg(c.used_cores) AS avg_used_cores, max(c.used_cores) AS max_used_cores, avg(c.used_memory) AS avg_used_memory,
       avg(CASE WHEN c.total_cores > 0 THEN c.used_cores / c.total_cores END) AS avg_core_share
FROM ({cluster_status}) c JOIN cluster_snapshots s USING (snapshot_id) GROUP BY ALL

-- Per master and app id: first and last poll, polls seen, name and state at the last poll.
SELECT s.master_url, l.id AS app_id, arg_max(l.name, (s.polled_at, s.snapshot_id)) AS name,
       min(s.polled_at) AS first_seen, max(s.polled_at) AS last_seen, count(*) AS snapshot_count,
       arg_max(l.state, (s.polled_at, s.snapshot_id)) AS last_state
FROM ({app_lookup}) l JOIN cluster_snapshots s USING (snapshot_id) GROUP BY ALL

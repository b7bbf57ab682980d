-- Snapshots whose body is a JSON object (b is the body, null otherwise).
SELECT snapshot_id, master_url, polled_at, CASE WHEN ok THEN body END AS b, ok
FROM (SELECT *, coalesce(json_valid(body) AND starts_with(ltrim(body), '{'), false) AS ok FROM cluster_snapshots)

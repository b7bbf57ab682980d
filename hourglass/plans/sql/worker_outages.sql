-- Runs of consecutive sightings of a worker in a state other than ALIVE.
SELECT master_url, worker_id, min(polled_at) AS started_at, max({'place': place, 'next_at': next_at}).next_at AS recovered_at,
       count(*) AS sighting_count, max({'place': place, 'state': state}).state AS last_state
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY master_url, worker_id, up ORDER BY place) AS run
    FROM (
        SELECT *, row_number() OVER w AS place, lead(polled_at) OVER w AS next_at, coalesce(state = 'ALIVE', false) AS up
        FROM (SELECT c.master_url, c.polled_at, snapshot_id, pos, json_extract_string(e.w, '$.id') AS worker_id,
                     json_extract_string(e.w, '$.state') AS state
              FROM ({worker_elements}) e JOIN cluster_snapshots c USING (snapshot_id))
        WHERE worker_id IS NOT NULL
        WINDOW w AS (PARTITION BY master_url, worker_id ORDER BY polled_at, snapshot_id, pos)
    )
)
WHERE NOT up GROUP BY master_url, worker_id, run

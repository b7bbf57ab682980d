import json

from hourglass.operators import snapshots as sn

# A status document made up for these tests: each list holds a complete entry, one that relies on
# defaults and one without an id or other required fields, and one application is in both lists.
FULL = {
    "status": "ALIVE", "cores": 11, "coresused": 3, "memory": 700, "memoryused": 50,
    "workers": [
        {"id": "north", "host": "10.0.0.1", "port": 1, "cores": 5, "memory": 300, "state": "ALIVE"},
        {"id": "south", "host": "10.0.0.2", "port": 2, "cores": 6, "memory": 400, "state": "DEAD"},
        {"id": "bare"},
        {"id": "east", "host": "10.0.0.3", "port": 3, "cores": 0, "memory": 0, "state": "alive"},
    ],
    "activeapps": [{"id": "both", "name": "now", "cores": 3, "memoryperslave": 9, "starttime": 5},
                   {"id": "plain", "name": "defaults"}, {"name": "nameless id"}],
    "completedapps": [{"id": "past", "name": "done", "cores": 1, "memoryperslave": 8, "starttime": 4},
                      {"id": "both", "name": "before", "state": "FINISHED"}],
}


def _snaps(spark, bodies):
    rows = [(i, "spark://m:7077", f"2025-03-03 0{i % 10}:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "snapshot_id long, master_url string, polled_at string, body string") \
        .selectExpr("snapshot_id", "master_url", "cast(polled_at as timestamp) as polled_at", "body")


BODIES = [json.dumps(FULL), json.dumps({"status": "ALIVE", "cores": 4}), json.dumps({"workers": [], "activeapps": []}),
          "<html><body>502 Bad Gateway</body></html>", None, '{"status": "ALIVE", "workers": [', ""]


def test_status_defaults_and_rejects(spark):
    got = {r.snapshot_id: tuple(r)[1:] for r in sn.cluster_status(_snaps(spark, BODIES)).collect()}
    assert got == {0: ("ALIVE", 11, 3, 700, 50, 4, 3), 1: ("ALIVE", 4, 0, 0, 0, 0, 0),
                   2: ("UNKNOWN", 0, 0, 0, 0, 0, 0)}


def test_workers_and_states(spark):
    s = _snaps(spark, BODIES)
    assert [r.id for r in sn.cluster_workers(s).orderBy("id").collect()] == ["east", "north", "south"]
    counts = {(r.snapshot_id, r.state): r.worker_count for r in sn.worker_state_counts(s).collect()}
    assert counts == {(0, "ALIVE"): 1, (0, "DEAD"): 1, (0, None): 1, (0, "alive"): 1}


def test_apps_defaults_lookup_and_running(spark):
    s = _snaps(spark, BODIES)
    apps = [tuple(r) for r in sn.cluster_apps(s, True).orderBy("id", "name").collect()]
    assert (0, "plain", "defaults", "RUNNING", 0, 0, None) in apps
    assert (0, "both", "before", "FINISHED", 0, 0, None) in apps
    assert len(apps) == 4
    active = sn.cluster_apps(s, False).collect()
    assert {r.id for r in active} == {"both", "plain"}
    looked = {r.id: r for r in sn.app_lookup(s).collect()}
    assert looked["both"].name == "now" and looked["both"].state == "RUNNING"
    assert {r.id for r in sn.running_apps(s).collect()} == {"both", "plain"}


def test_quarantine(spark):
    q = {(r.snapshot_id, r.item_kind, r.item_index) for r in sn.quarantine(_snaps(spark, BODIES)).collect()}
    assert q == {(3, "snapshot", None), (4, "snapshot", None), (5, "snapshot", None), (6, "snapshot", None),
                 (0, "worker", 2), (0, "active_app", 2)}


def test_one_bad_field_costs_only_itself(spark):
    worker = {"id": "w", "host": "h", "port": "77", "cores": 4.0, "memory": 1, "state": "ALIVE"}
    app = {"id": "a", "name": "n", "starttime": ""}
    bodies = ["\n\t" + json.dumps({"cores": 4.0, "workers": [worker], "activeapps": [app]}),
              json.dumps({"cores": 2, "workers": "none"}), json.dumps({"cores": 2}) + " more", "{}{}"]
    snapshots = _snaps(spark, bodies)
    assert {r.snapshot_id: (r.total_cores, r.worker_count) for r in sn.cluster_status(snapshots).collect()} == {0: (4, 1), 1: (2, 0)}
    assert [(r.port, r.cores) for r in sn.cluster_workers(snapshots).collect()] == [(77, 4)]
    assert [(r.id, r.submitted_time) for r in sn.cluster_apps(snapshots).collect()] == [("a", None)]

"""Session helpers: UTC time zone and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "hourglass", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session configured for these jobs (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        **_SESSION_SETTINGS,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Catalyst's JSON expression pruning rewrites one from_json feeding several
# fields into one pruned from_json per field, so every payload would be parsed
# once per field it yields.  The jobs here read most fields of each payload,
# where a single parse per row is several times cheaper.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def ensure_utc(spark: SparkSession) -> None:
    """Prepare the session for these jobs: UTC instants and one JSON parse per payload.

    Readings and windows are UTC instants, so day and hour buckets need a UTC
    session zone.
    """
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of 4 MB at most, unless the session has a limit of its own.

    Spark's default of 64 MB takes several times as much again in each Python
    worker, which keeps it for all later tasks.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that runs in this block when the query ends.

    Otherwise they stay until the garbage collector of Spark's driver finds them
    unused, so a job of many steps piles them up.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  In
    local mode, where it may be unset, a fresh temporary folder is taken.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="hourglass-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/hourglass/{label}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """Short unique text for per-run catalog names."""
    return uuid.uuid4().hex[:10]

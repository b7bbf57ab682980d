"""Shaping polled cluster status documents: status rows, workers, applications, rejects.

A snapshot row holds one JSON document.  It is parsed once with a declared
schema; a document that is not a JSON object (HTML error pages, truncated
text, null) is rejected before any default is applied, so it can never pass
as an empty ``UNKNOWN`` cluster.  Lists are unnested per row, which needs no
shuffle; only app lookups group across list entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import series
from hourglass.schemas import APP_COLUMNS, CLUSTER_STATUS, WORKER_FIELDS


def _is_object(value):
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _typed_items(items, schema: T.StructType):
    """Each element of a list by its fields; an element that is no object is null."""
    return F.transform(items, lambda item: F.when(_is_object(item), _typed(item, schema)))


def _typed(value, schema: T.StructType):
    """The fields of a JSON object, each converted by itself: what does not fit its type is null and costs no other field."""
    fields = []
    for field in schema.fields:
        path = f"$.{field.name}"
        if isinstance(field.dataType, T.ArrayType):
            items, element = F.try_variant_get(value, path, "array<variant>"), field.dataType.elementType
            typed = _typed_items(items, element)
        else:
            typed = F.try_variant_get(value, path, field.dataType.simpleString())
        fields.append(typed.alias(field.name))
    return F.struct(*fields)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``doc`` (the status document's typed fields) and ``is_object`` to each snapshot row.

    The body is read as the only element of a list, which anything behind the
    document breaks.  The explode of one element keeps later filters above it,
    so each body is parsed once.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    parsed = snapshots.select("*", F.explode(F.array(listed)).alias("_list"))
    document = F.when(F.size("_list") == 1, F.get("_list", F.lit(0)))
    parsed = parsed.select(*snapshots.columns, F.explode(F.array(document)).alias("_document"))
    doc = F.when(_is_object(F.col("_document")), _typed(F.col("_document"), CLUSTER_STATUS))
    parsed = parsed.select(*snapshots.columns, F.explode(F.array(doc)).alias("doc"))
    return parsed.withColumn("is_object", F.col("doc").isNotNull())


def accepted_snapshots(snapshots: DataFrame) -> DataFrame:
    return parse_snapshots(snapshots).where("is_object")


def _zero(c: str):
    return F.coalesce(F.col(f"doc.{c}"), F.lit(0)).cast("bigint")


def cluster_status(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One status row per readable document; missing numbers are 0, missing status UNKNOWN."""
    d = accepted_snapshots(snapshots)
    return d.select(
        "snapshot_id",
        *keep,
        F.coalesce(F.col("doc.status"), F.lit("UNKNOWN")).alias("status"),
        _zero("cores").alias("total_cores"),
        _zero("coresused").alias("used_cores"),
        _zero("memory").alias("total_memory"),
        _zero("memoryused").alias("used_memory"),
        F.coalesce(F.size("doc.workers"), F.lit(0)).cast("bigint").alias("worker_count"),
        F.coalesce(F.size("doc.activeapps"), F.lit(0)).cast("bigint").alias("active_app_count"),
    )


def _worker_elements(snapshots: DataFrame) -> DataFrame:
    d = accepted_snapshots(snapshots)
    return d.select("snapshot_id", F.posexplode("doc.workers").alias("item_index", "w"))


def _complete(struct_col: str, fields: list[str]):
    return reduce(lambda a, b: a & b, [F.col(f"{struct_col}.{f}").isNotNull() for f in fields])


def cluster_workers(snapshots: DataFrame) -> DataFrame:
    """One row per complete worker (all six fields present); any state text passes."""
    w = _worker_elements(snapshots)
    return (w.where(F.col("w").isNotNull() & _complete("w", WORKER_FIELDS))
            .select("snapshot_id", *[F.col(f"w.{f}").alias(f) for f in WORKER_FIELDS]))


def worker_state_counts(snapshots: DataFrame) -> DataFrame:
    """Workers per (snapshot, state), complete or not; a missing state is the null group."""
    w = _worker_elements(snapshots)
    return (w.groupBy("snapshot_id", F.col("w.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("worker_count")))


def worker_outages(snapshots: DataFrame, slice_width: str = "1 day") -> DataFrame:
    """Runs of consecutive polls that list a worker in a state other than ALIVE.

    Polls that do not list the worker say nothing about it.  ``recovered_at`` is
    the next poll that lists it, null while the outage lasts.
    """
    documents = accepted_snapshots(snapshots)
    sightings = documents.select("master_url", "polled_at", "snapshot_id", F.posexplode("doc.workers").alias("item", "w")).where("w.id is not null")
    sightings = sightings.select("master_url", F.col("w.id").alias("worker_id"), "polled_at", "snapshot_id", "item", F.col("w.state").alias("state"))
    order = ["polled_at", "snapshot_id", "item"]
    runs = series.state_runs(
        sightings.withColumn("up", F.coalesce(F.col("state") == "ALIVE", F.lit(False))), ["master_url", "worker_id"], order, "up",
        {"sighting_count": ("sum", F.lit(1)), "latest": ("max", F.struct(*order, "state"))}, slice_width)
    return runs.where("not up").select(
        "master_url", "worker_id", F.col("first.polled_at").alias("started_at"), F.col("follows.polled_at").alias("recovered_at"),
        F.col("sighting_count").cast("bigint").alias("sighting_count"), F.col("latest.state").alias("last_state"))


def _app_elements(snapshots: DataFrame, include_completed: bool) -> DataFrame:
    """Entries of the active and then the completed list, which are joined inside each row."""
    lists = [("activeapps", 0, "RUNNING", "active_app")]
    if include_completed:
        lists.append(("completedapps", 1, "FINISHED", "completed_app"))

    def described(rank: int, default_state: str, kind: str):
        return lambda app, index: F.struct(
            F.lit(rank).alias("list_rank"), F.lit(default_state).alias("default_state"), F.lit(kind).alias("item_kind"),
            index.alias("item_index"), app.alias("a"))

    entries = [F.transform(f"doc.{name}", described(*rest)) for name, *rest in lists]
    found = F.flatten(F.filter(F.array(*entries), lambda entry: entry.isNotNull()))
    return (accepted_snapshots(snapshots).select("snapshot_id", "master_url", "polled_at", F.explode(found).alias("e"))
            .select("snapshot_id", "master_url", "polled_at", "e.*"))


def _app_row(default_state: str = "default_state"):
    return [
        F.col("a.id").alias("id"),
        F.col("a.name").alias("name"),
        F.coalesce(F.col("a.state"), F.col(default_state)).alias("state"),
        F.coalesce(F.col("a.cores"), F.lit(0)).cast("bigint").alias("cores"),
        F.coalesce(F.col("a.memoryperslave"), F.lit(0)).cast("bigint").alias("memory_per_executor"),
        F.col("a.starttime").cast("bigint").alias("submitted_time"),
    ]


def cluster_apps(snapshots: DataFrame, include_completed: bool = True, keep_position: bool = False) -> DataFrame:
    """Applications of each document, active ones first, with list defaults; no de-duplication.

    Entries without id or name are left out (see ``quarantine``).
    """
    a = _app_elements(snapshots, include_completed)
    out = a.where(F.col("a").isNotNull() & _complete("a", ["id", "name"]))
    extra = ["master_url", "polled_at", "list_rank", "item_index"] if keep_position else []
    return out.select("snapshot_id", *_app_row()[:6], *extra)


def running_apps(snapshots: DataFrame) -> DataFrame:
    """Active applications whose state is exactly RUNNING (missing states default to RUNNING)."""
    return cluster_apps(snapshots, include_completed=False).where(F.col("state") == "RUNNING")


def app_lookup(snapshots: DataFrame) -> DataFrame:
    """Per document and app id, the first entry: active list before completed, earlier positions first."""
    apps = cluster_apps(snapshots, include_completed=True, keep_position=True)
    first = F.min_by(F.struct(*[c for c in APP_COLUMNS if c not in ("snapshot_id", "id")], "master_url", "polled_at"),
                     F.struct("list_rank", "item_index"))
    return (apps.groupBy("snapshot_id", "id").agg(first.alias("f"))
            .select("snapshot_id", "id", "f.*"))


def app_last_seen(snapshots: DataFrame) -> DataFrame:
    """Per master and app id: first / last poll time, polls seen, and name and state at the last poll."""
    looked = app_lookup(snapshots)
    last = F.max_by(F.struct("state", "name"), F.struct("polled_at", "snapshot_id"))
    return looked.groupBy("master_url", F.col("id").alias("app_id")).agg(
        last.alias("l"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshot_count"),
    ).select("master_url", "app_id", F.col("l.name").alias("name"), "first_seen", "last_seen",
             "snapshot_count", F.col("l.state").alias("last_state"))


def hourly_utilization(snapshots: DataFrame) -> DataFrame:
    """Per master and UTC hour of polling: snapshots and mean / peak core and memory use."""
    j = cluster_status(snapshots, keep=("master_url", "polled_at"))
    share = F.when(F.col("total_cores") > 0, F.col("used_cores") / F.col("total_cores"))
    return j.groupBy("master_url", F.window("polled_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg("used_cores").alias("avg_used_cores"),
        F.max("used_cores").alias("max_used_cores"),
        F.avg("used_memory").alias("avg_used_memory"),
        F.avg(share).alias("avg_core_share"),
    )


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Rejected items with a reason and the raw text: unreadable documents, incomplete workers and apps."""
    p = parse_snapshots(snapshots)
    bad_docs = p.where(~F.col("is_object")).select(
        "snapshot_id", F.lit("snapshot").alias("item_kind"), F.lit(None).cast("int").alias("item_index"),
        F.when(F.col("body").isNull(), "body is null").otherwise("body is not a JSON object").alias("reason"),
        F.col("body").alias("raw"))
    workers = _worker_elements(snapshots)
    missing_w = F.filter(F.array(*[F.when(F.col(f"w.{f}").isNull(), F.lit(f)) for f in WORKER_FIELDS]),
                         lambda x: x.isNotNull())
    bad_workers = workers.where(F.col("w").isNull() | ~_complete("w", WORKER_FIELDS)).select(
        "snapshot_id", F.lit("worker").alias("item_kind"), F.col("item_index").cast("int"),
        F.concat(F.lit("worker lacks "), F.array_join(missing_w, ", ")).alias("reason"),
        F.to_json("w").alias("raw"))
    apps = _app_elements(snapshots, include_completed=True)
    missing_a = F.filter(F.array(*[F.when(F.col(f"a.{f}").isNull(), F.lit(f)) for f in ("id", "name")]),
                         lambda x: x.isNotNull())
    bad_apps = apps.where(F.col("a").isNull() | ~_complete("a", ["id", "name"])).select(
        "snapshot_id", "item_kind", F.col("item_index").cast("int"),
        F.concat(F.lit("application lacks "), F.array_join(missing_a, ", ")).alias("reason"),
        F.to_json("a").alias("raw"))
    return bad_docs.unionByName(bad_workers).unionByName(bad_apps)

"""The partitioned hourly statistics table on plain Parquet.

The table is partitioned by ``window_date`` (UTC day of ``window_start``) and
``sensor_type``.  Dynamic partition overwrite is a table option, so every write
replaces exactly the partitions present in the written rows and leaves all
others alone.  On plain Parquet these writes assume a single writer and are not
atomic across partitions; an Iceberg catalog (see ``sources.connectors``) gives
transactional MERGE where its runtime is available.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.schemas import HOURLY_STATS_COLUMNS, STATS_KEYS, STATS_VALUE_COLUMNS
from hourglass.session import run_suffix, scratch_dir

PARTITION_COLUMNS = ["window_date", "sensor_type"]
_VERSION = "hourglass.version"

_STATS_DDL = """
    window_start TIMESTAMP, window_end TIMESTAMP, sensor_id STRING, sensor_type STRING,
    location STRING, avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE,
    stddev_value DOUBLE, reading_count BIGINT, processed_at TIMESTAMP, window_date DATE
"""


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{loc}")


def run_table_name(spark: SparkSession, base: str, namespace_prefix: str = "telemetry") -> str:
    """A table name in a namespace of its own for one run (jobs never share state by accident)."""
    ns = f"{namespace_prefix}_{run_suffix()}"
    create_namespace(spark, ns, scratch_dir(spark, ns))
    return f"{ns}.{base}"


def create_stats_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the statistics table if absent, partitioned by UTC day and sensor type.

    ``name`` is a view of the stored table, so that ``rebuild_table`` can put
    another one behind the same name.
    """
    if "." in name:
        create_namespace(spark, name.split(".")[0])
    if not spark.catalog.tableExists(name):
        _show(spark, name, _new_version(spark, name, location))


def _new_version(spark: SparkSession, name: str, location: str | None) -> str:
    version = f"{name}__v{run_suffix()}"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {version} ({_STATS_DDL}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode'='dynamic') "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}){loc}"
    )
    return version


def _show(spark: SparkSession, name: str, version: str) -> None:
    # Only the end of the name is noted: Spark hides property values that hold "url", as "hourly" does.
    suffix = version.removeprefix(name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_VERSION}'='{suffix}') AS SELECT * FROM {version}")


def stored_in(spark: SparkSession, name: str) -> str:
    """The table that the view ``name`` shows; a table itself is returned as it is."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return name + properties.get(_VERSION, "")


def with_window_date(stats: DataFrame) -> DataFrame:
    """Add the partition column and store an empty sensor_type as null.

    Parquet folders read ``sensor_type=`` back as null, so turning ``""`` into
    null first keeps stored and freshly computed keys equal.
    """
    return (stats.withColumn("sensor_type", F.nullif(F.col("sensor_type"), F.lit("")))
            .withColumn("window_date", F.to_date("window_start")))


def save_table(df: DataFrame, name: str, location: str, partition_by: list[str] | None = None) -> None:
    """Save a DataFrame as a new external Parquet table; an existing table or folder is never replaced."""
    writer = df.write.mode("errorifexists").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format("parquet").saveAsTable(name)


def overwrite_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace only the (window_date, sensor_type) partitions present in ``rows``.

    ``insertInto`` matches columns by position and the table keeps its
    partition columns last, so the rows are projected onto the table's own
    column order first.  A rebalance on the partition columns lets adaptive
    execution write about one file per partition, coalescing small
    partitions and splitting a hot one over several writers.
    """
    stored = stored_in(spark, table)
    target_cols = spark.table(stored).columns
    if "window_date" not in rows.columns:
        rows = with_window_date(rows)
    (rows.select(*target_cols)
     .hint("rebalance", *PARTITION_COLUMNS)
     .write.insertInto(stored, overwrite=True))
    spark.catalog.refreshTable(stored)


def read_stats(spark: SparkSession, table: str) -> DataFrame:
    """The table in its declared 11-column order."""
    return spark.table(table).select(*HOURLY_STATS_COLUMNS)


def _key_match(null_safe: bool) -> Column:
    """Match of the aliased target ``t`` and source ``s`` on the four merge keys."""
    def eq(k: str) -> Column:
        a, b = F.col(f"t.{k}"), F.col(f"s.{k}")
        return a.eqNullSafe(b) if null_safe else a == b
    return reduce(lambda x, y: x & y, [eq(k) for k in STATS_KEYS])


def assert_unique_keys(source: DataFrame, keys: list[str] = STATS_KEYS) -> None:
    """Refuse a load holding two rows with the same (non-null) merge keys."""
    dup = (source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
           .groupBy(*keys).count().where("count > 1").limit(1).collect())
    if dup:
        raise ValueError(f"load holds repeated merge keys, e.g. {dup[0].asDict()}")


def merge_classify(target: DataFrame, source: DataFrame, null_safe: bool = False) -> DataFrame:
    """Classify rows by the four merge keys: updated, inserted or untouched.

    One full outer join: a target row with a matching source row is
    ``updated``, a target row without one ``untouched``, a source row matching
    nothing ``inserted``.  With plain equality a key with a null part never
    matches.
    """
    t = target.select(*STATS_KEYS).withColumn("_t", F.lit(True)).alias("t")
    s = source.select(*STATS_KEYS).withColumn("_s", F.lit(True)).alias("s")
    j = t.join(s, _key_match(null_safe), "full_outer")
    has_t, has_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
    action = F.when(has_t & has_s, "updated").when(has_t, "untouched").otherwise("inserted")
    keys = [F.when(has_t, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in STATS_KEYS]
    return j.select(*keys, action.alias("action"))


def upserted_rows(target: DataFrame, source: DataFrame, null_safe: bool = False) -> DataFrame:
    """The merge result: matched target rows take the source's values, others stay, misses are added."""
    t = target.select(*HOURLY_STATS_COLUMNS).withColumn("_t", F.lit(True)).alias("t")
    s = source.select(*HOURLY_STATS_COLUMNS).withColumn("_s", F.lit(True)).alias("s")
    j = t.join(s, _key_match(null_safe), "full_outer")
    has_t, has_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
    cols = [F.when(has_t, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in STATS_KEYS]
    cols += [F.when(has_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in STATS_VALUE_COLUMNS]
    return j.select(*cols).select(*HOURLY_STATS_COLUMNS)


def in_partitions_of(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``rows`` that lie in a (window_date, sensor_type) partition of ``touched``; null types are one partition."""
    partitions = touched.select(*PARTITION_COLUMNS).distinct().alias("p")
    same = (F.col("r.window_date") == F.col("p.window_date")) & F.col("r.sensor_type").eqNullSafe(F.col("p.sensor_type"))
    return rows.alias("r").join(partitions, same, "left_semi")


def _written(load: DataFrame) -> DataFrame:
    """The load, computed once and kept in a few files.

    In a stream, a load held in memory keeps all shuffle partitions, however small
    it is, and each of the steps that read it starts a task for every one of them.
    """
    path = scratch_dir(load.sparkSession, "load")
    load.write.parquet(path)
    return load.sparkSession.read.schema(load.schema).parquet(path)


def upsert_replace(spark: SparkSession, source: DataFrame, table: str, null_safe: bool = False,
                   loaded_at: Column | None = None) -> None:
    """MERGE semantics on Parquet: rewrite only the partitions the source touches.

    Target rows of the touched partitions are merged with the source (a match
    replaces the seven value columns, a miss is inserted, others stay) and
    those partitions are overwritten; no other partition is read or written.

    Keys with a null part match nothing, so repeating a load would insert them
    again.  ``loaded_at``, the ``processed_at`` of this load alone, prevents it:
    such rows of an earlier attempt at the same load are replaced.
    """
    source = _written(with_window_date(source))
    assert_unique_keys(source)
    # Two numbers bound the scan of the target; the join then picks the partitions.
    day = F.unix_date("window_date")
    first, last = source.agg(F.min(day), F.max(day)).first()
    if first is None:
        return
    days = F.col("window_date").between(*(F.date_from_unix_date(F.lit(d)) for d in (first, last)))
    target = in_partitions_of(spark.table(table).where(days), source)
    if loaded_at is not None:
        no_match = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in STATS_KEYS])
        target = target.where(~(no_match & F.col("processed_at").eqNullSafe(loaded_at)))
    overwrite_partitions(spark, upserted_rows(target, source, null_safe), table)


def rebuild_table(spark: SparkSession, rows: DataFrame, name: str, root: str) -> str:
    """Replace the whole table in one step for its readers; loads go on under the same name.

    Plain Parquet cannot swap a table's contents in place, so the rows are
    written to a new table under ``root`` and the view ``name`` is switched to
    it: readers see the old rows or the new ones, never a mix.  The old table
    stays for readers that have begun.  Returns the new table's name.
    """
    if "." in name:
        create_namespace(spark, name.split(".")[0])
    version = _new_version(spark, name, f"{root.rstrip('/')}/{name.split('.')[-1]}-{run_suffix()}")
    overwrite_partitions(spark, rows, version)
    _show(spark, name, version)
    return version


def publish(spark: SparkSession, rows: DataFrame, location: str, views: dict[str, str]) -> None:
    """Write ``rows`` to a new folder and show parts of them as views, which all change at the same moment.

    ``views`` maps each view's name to the condition of its rows.  The views read
    one more view, and only that one is replaced.  The previous rows stay for
    readers that have begun.
    """
    first = next(iter(views))
    if "." in first:
        create_namespace(spark, first.split(".")[0])
    version = f"{first}__v{run_suffix()}"
    save_table(rows, version, location)
    spark.sql(f"CREATE OR REPLACE VIEW {first}__all AS SELECT * FROM {version}")
    for name, condition in views.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT * FROM {first}__all WHERE {condition}")


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, in two steps, so that no long list is ever held."""
    step = 10_000
    parts = rows.where(F.col(times) > 0).withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / step))))
    held = F.least(F.lit(step), F.col(times) - F.col("_part") * step)
    return parts.withColumn("_copy", F.explode(F.sequence(F.lit(1), held))).drop("_part", "_copy", times)


def newest_rows(stats: DataFrame) -> DataFrame:
    """Every row of the statistics table with ``removed``: false for the one that stays for each hour and series.

    That is the row of the latest load; rows of the same time follow a total order
    of their values, in which null is smallest and NaN largest.  Equal rows are
    counted first, so that one that was written many times meets the others once.
    """
    stats = stats.select(*HOURLY_STATS_COLUMNS).withColumn("sensor_type", F.nullif(F.col("sensor_type"), F.lit("")))
    order = F.struct("processed_at", "reading_count", "avg_value", "min_value", "max_value", "stddev_value", "window_end")
    counted = stats.groupBy(*HOURLY_STATS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    newest = counted.groupBy(*STATS_KEYS).agg(F.max(order).alias("_newest"))
    rows = counted.alias("t").join(newest.alias("s"), _key_match(null_safe=True)).select("t.*", (order == F.col("_newest")).alias("_stays"))
    kept = rows.where("_stays").select(*HOURLY_STATS_COLUMNS, F.lit(False).alias("removed"))
    others = rows.withColumn("_n", F.col("_n") - F.col("_stays").cast("int"))
    return kept.unionByName(_repeated(others, "_n").select(*HOURLY_STATS_COLUMNS, F.lit(True).alias("removed")))


def list_catalog(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Namespaces of the catalog, or the tables of one namespace."""
    if namespace is None:
        return spark.sql("SHOW NAMESPACES")
    return spark.sql(f"SHOW TABLES IN {namespace}")


def drop_table(spark: SparkSession, name: str, purge: bool = True) -> None:
    """Drop a table if present, with the view that shows it (``PURGE`` removes a managed table's data at once)."""
    if not spark.catalog.tableExists(name):
        return
    stored = stored_in(spark, name)
    if stored != name:
        spark.sql(f"DROP VIEW {name}")
    spark.sql(f"DROP TABLE IF EXISTS {stored}{' PURGE' if purge else ''}")


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)

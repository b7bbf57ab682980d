"""A global row index after a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranked(df: DataFrame, order: list[Column], partitions: int | None = None, out: str = "rank") -> DataFrame:
    """Number the rows 1..N in ``order`` (which must be a total order).

    A plain ``row_number()`` over an unpartitioned window moves every row to
    one task.  Instead the rows are range-partitioned on the order, numbered
    within each range, and shifted by the sizes of the ranges before them.
    The range layout is checkpointed to the shared checkpoint folder so the
    size pass and the numbering pass see identical ranges; only one row per
    range (the offsets) is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.col("_offset") + local).cast("bigint"))
            .drop("_range", "_offset"))

"""Ordered series cut into time slices: runs of equal state, and the widest gaps.

One busy series may hold a large part of all rows, so no step here sorts a whole
series in one task.  Each slice is put in order by itself and reduced to its
runs, or to its first and last time.  Only what lies at the edge of a slice can
go on in the next one, so the second step sees a few rows per slice, however many
rows it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.functions import codec

_MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


def _measured(measures: dict[str, tuple[str, Column]], merging: bool) -> list[Column]:
    return [_MERGES[kind](F.col(name) if merging else value).alias(name) for name, (kind, value) in measures.items()]


def state_runs(rows: DataFrame, keys: list[str], order: list[str], state: str, measures: dict[str, tuple[str, Column]],
               slice_width: str = "1 day") -> DataFrame:
    """Longest runs of consecutive rows of equal ``state`` in each series.

    A series is the rows with equal ``keys`` (null equals null), ordered by the
    columns ``order``, of which the first is a timestamp.  Rows that tie in all
    of them must agree in their state.  Per run: the keys, the state, the order
    columns of its ``first`` and ``last`` row and of the row that ``follows`` it
    (null at the end of the series) as structs, and the measures.  A measure is ``sum``,
    ``min`` or ``max`` of an expression; these three can be merged across slices.

    ``slice_width`` bounds what one task sorts; it does not change the result.
    """
    place = F.struct(*order)
    cut = codec.bucket_start(F.col(order[0]), codec.duration_micros(slice_width))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    changed = F.coalesce(~F.col(state).eqNullSafe(F.lag(state).over(in_slice)) | (F.row_number().over(in_slice) == 1), F.lit(True))
    numbered = (rows.withColumn("_slice", cut).withColumn("_changed", changed.cast("int"))
                .withColumn("_run", F.sum("_changed").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))))
    runs = numbered.groupBy(*keys, "_slice", "_run").agg(
        F.first(state).alias(state), F.min(place).alias("first"), F.max(place).alias("last"), *_measured(measures, False))
    among = Window.partitionBy(*keys, "_slice").orderBy("_run")
    runs = (runs.withColumn("follows", F.lead("first").over(among))
            .withColumn("_edge", (F.col("_run") == 1) | F.col("follows").isNull()))

    # Runs of one slice never merge with each other: they differ, or others lie between them.
    along = Window.partitionBy(*keys).orderBy("_slice", "_run")
    joins = F.col(state).eqNullSafe(F.lag(state).over(along)) & (F.col("_slice") != F.lag("_slice").over(along))
    edges = (runs.where("_edge").withColumn("follows", F.coalesce("follows", F.lead("first").over(along)))
             .withColumn("_starts", F.when(F.coalesce(joins, F.lit(False)), 0).otherwise(1))
             .withColumn("_run", F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0))))
    merged = edges.groupBy(*keys, "_run").agg(
        F.first(state).alias(state), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max_by("follows", "last").alias("follows"), *_measured(measures, True))
    columns = [*keys, state, "first", "last", "follows", *measures]
    return runs.where(~F.col("_edge")).select(*columns).unionByName(merged.select(*columns))


def widest_gaps(rows: DataFrame, keys: list[str], time: str, slice_width: str = "1 day") -> DataFrame:
    """Per series, the two neighbouring distinct times that lie furthest apart, as ``gap_start`` and ``gap_end``.

    Of equally wide gaps the earliest counts; a series with one distinct time
    has nulls.  Rows without a time are ignored.
    """
    cut = codec.bucket_start(F.col(time), codec.duration_micros(slice_width))
    times = rows.where(F.col(time).isNotNull()).select(*keys, F.col(time).alias("_t"), cut.alias("_slice")).distinct()

    def gap(start: Column, end: Column) -> Column:
        """Ordered by width, then the earlier first; null where either end is missing."""
        start_micros, end_micros = F.unix_micros(start), F.unix_micros(end)
        return F.when(start.isNotNull() & end.isNotNull(), F.struct(
            (end_micros - start_micros).alias("width"), (-start_micros).alias("before"), start.alias("gap_start"), end.alias("gap_end")))

    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_t")
    slices = (times.withColumn("_gap", gap(F.lag("_t").over(in_slice), F.col("_t")))
              .groupBy(*keys, "_slice").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_gap").alias("_gap")))
    along = Window.partitionBy(*keys).orderBy("_slice")
    between = gap(F.lag("_last").over(along), F.col("_first"))
    widest = slices.withColumn("_gap", F.greatest("_gap", between)).groupBy(*keys).agg(F.max("_gap").alias("_gap"))
    return widest.select(*keys, "_gap.gap_start", "_gap.gap_end")

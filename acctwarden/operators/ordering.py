"""Dense positions in the order of some columns without a single-partition window.

A global ``row_number()`` moves every row into one task.  Here Spark cuts the rows
into ranges of the whole order, sized from the data, so that rows sharing one
instant spread over the ranges too.  Rows are numbered range by range and shifted
by the number of rows in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwarden.sources.sinks import work_dir


def ordered_positions(df: DataFrame, ts: str = "ts", seq: str = "seq", name: str = "pos") -> DataFrame:
    """Add ``name``: 1, 2, ... in (ts, seq) order.

    The sorted rows are checkpointed, because the cuts come from a sample and
    would fall elsewhere if a range were computed again.
    """
    spark = df.sparkSession
    work_dir(spark)
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The upper bits of this id are the partition, the lower 33 the row within it.
    placed = (df.repartitionByRange(pieces, ts, seq).sortWithinPartitions(ts, seq)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: one window over them is cheap.
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    row = F.col("_place") - F.shiftleft("_range", 33)
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + row + 1).cast("long")).drop("_range", "_place", "_offset"))

"""What streams keep between micro-batches: rows that wait for their turn, and current tables.

``in_order`` holds rows back until the watermark has passed them, so that
micro-batches follow event time however the rows arrived.  ``with_end`` and
``end_input`` let a finished input push out the rows still waiting; a plain stop
does not, and the query goes on from its checkpoint.  ``CurrentTable`` keeps a table
as one stored snapshot and the changes of the few micro-batches since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctwarden.streaming.sources import exists

END_SCHEMA = T.StructType([T.StructField("ts", T.TimestampType())])
#: Micro-batches between two snapshots of a current table.
FOLD_EVERY = 10


def with_end(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """``stream`` with the end marks written to ``folder``: rows of nulls but for ``ts``.

    A mark lies past every event time.  It must count for the watermark and be
    left out of results.
    """
    spark.createDataFrame([], END_SCHEMA).write.mode("ignore").parquet(folder)
    return stream.unionByName(spark.readStream.schema(END_SCHEMA).parquet(folder), allowMissingColumns=True)


def end_input(spark: SparkSession, folder: str) -> None:
    """Declare an input finished: the watermark will pass all of its rows."""
    spark.sql("SELECT timestamp'9999-01-01 00:00:00' AS ts").write.mode("append").parquet(folder)


def lateness(delay: str) -> str:
    """A watermark that keeps rows exactly ``delay`` late; Spark drops rows equal to the watermark."""
    return f"{delay} 1 millisecond"


def in_order(stream: DataFrame, delay: str, key: str = "seq", ts: str = "ts") -> DataFrame:
    """The rows of ``stream``, once per ``key``, each in the first micro-batch after the watermark has passed it.

    Every row of a micro-batch is then later than all rows of earlier ones.  Rows
    that share ``key`` must be copies.  Spark's own aggregation state holds the
    waiting rows, spread by their key, and drops them as they leave; rows older
    than the watermark on arrival are dropped and counted.
    """
    held = stream.withWatermark(ts, lateness(delay)).groupBy(ts, key).agg(F.any_value(F.struct(*stream.columns)).alias("row"))
    # A test of the grouping key itself would remove end marks before they count for the watermark.
    return held.select("row.*").where(F.col(key).isNotNull())


class CurrentTable:
    """A table that micro-batches change by key, stored below ``folder``.

    Each micro-batch writes the rows it added, changed or removed.  Every
    ``fold_every`` micro-batches these are folded into a new snapshot.  Places are
    reused in turn, so the number of folders does not grow, and a micro-batch
    reads at most one snapshot and the changes since.  All places follow from
    the batch number: a repeated micro-batch finds the table as it was and
    overwrites only what it wrote itself.
    """

    def __init__(self, spark: SparkSession, folder: str, start: DataFrame, key: str, fold_every: int | None = None):
        self.spark, self.folder, self.start, self.key, self.fold_every = spark, folder, start, key, fold_every or FOLD_EVERY
        self.changed = T.StructType([*(T.StructField(f.name, f.dataType) for f in start.schema),
                                     T.StructField("removed", T.BooleanType()), T.StructField("changed_in", T.LongType())])

    def _changes(self, batch_id: int) -> str:
        return f"{self.folder}/changes-{batch_id % self.fold_every}"

    def _snapshot(self, period: int) -> str:
        return f"{self.folder}/snapshot-{period % 2}"

    def _state(self, period: int, end: int) -> DataFrame:
        """The snapshot that starts ``period`` with the changes of its micro-batches before ``end``."""
        base = self.start if period == 0 else self.spark.read.schema(self.start.schema).parquet(self._snapshot(period))
        places = [self._changes(b) for b in range(period * self.fold_every, end)]
        if not places:
            return base
        row = F.struct(*self.start.columns, "removed")
        last = (self.spark.read.schema(self.changed).parquet(*places).where(F.col(self.key).isNotNull())
                .groupBy(F.col(self.key).alias("_key")).agg(F.max_by(row, "changed_in").alias("row")))
        kept = base.join(last.select("_key"), F.col(self.key) == F.col("_key"), "left_anti")
        return kept.unionByName(last.where("not row.removed").select("row.*").drop("removed"))

    def before(self, batch_id: int) -> DataFrame:
        """The table as micro-batch ``batch_id`` finds it."""
        return self._state(batch_id // self.fold_every, batch_id)

    def apply(self, batch_id: int, stored: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Store rows added or changed by a micro-batch, and remove the keys of ``removed``; removal wins."""
        stored = self.spark.createDataFrame([], self.start.schema) if stored is None else stored
        changes = stored.select(*self.start.columns).withColumn("removed", F.lit(False))
        if removed is not None:
            gone = removed.select(self.key).distinct()
            changes = changes.join(gone, self.key, "left_anti").unionByName(gone.withColumn("removed", F.lit(True)), allowMissingColumns=True)
        # A row without a key tells the last micro-batch even if it changed nothing.
        mark = self.spark.range(1).select(F.lit(True).alias("removed"))
        (changes.unionByName(mark, allowMissingColumns=True).withColumn("changed_in", F.lit(batch_id).cast("long"))
         .select(*self.changed.fieldNames()).write.mode("overwrite").parquet(self._changes(batch_id)))
        if (batch_id + 1) % self.fold_every == 0:
            period = batch_id // self.fold_every
            self._state(period, batch_id + 1).write.mode("overwrite").parquet(self._snapshot(period + 1))

    def current(self) -> DataFrame:
        """The table after the last micro-batch."""
        places = [p for p in map(self._changes, range(self.fold_every)) if exists(self.spark, p)]
        if not places:
            return self.start
        return self.before(self.spark.read.schema(self.changed).parquet(*places).agg(F.max("changed_in")).first()[0] + 1)

"""A stored table that is looked up and changed by its key.

Rows lie in folders by a hash of the key, and within them in Spark's buckets of the
key.  A lookup joins the buckets as they lie, so only the wanted keys are shuffled.
A change rewrites only the folders that hold changed keys; Spark swaps each folder
once its new files are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "key_part"


class KeyedStore:
    """The table ``name`` below ``path``; ``key`` is unique and never null.

    ``parts`` bounds how much a small change rewrites, ``buckets`` the number of
    tasks of a lookup.  With fewer buckets than ``spark.sql.shuffle.partitions`` Spark
    may prefer to shuffle the table after all.  Both must stay as the table was
    created with.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, key: str, parts: int = 64, buckets: int = 200):
        self.spark, self.name, self.path, self.key, self.parts, self.buckets = spark, name, path, key, parts, buckets

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PART, F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def create(self, df: DataFrame) -> KeyedStore:
        """Write ``df`` as the table's first content."""
        (self._placed(df).repartition(self.buckets, self.key).write.partitionBy(PART).bucketBy(self.buckets, self.key).sortBy(self.key)
         .option("path", self.path).saveAsTable(self.name))
        return self

    def attach(self, schema: str) -> KeyedStore:
        """Make an existing folder known to a new session; ``schema`` is the table's DDL."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, {PART} INT) USING parquet PARTITIONED BY ({PART}) "
                       f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")
        return self

    def table(self) -> DataFrame:
        return self.spark.table(self.name).where(F.col(self.key).isNotNull()).drop(PART)

    def apply(self, stored: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Add or replace the rows of ``stored`` and delete the keys of ``removed``."""
        old = self.spark.table(self.name)
        columns = [c for c in old.columns if c != PART]
        keys = [df.select(self.key) for df in (stored, removed) if df is not None]
        changed = self._placed(keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1])).distinct()
        parts = [r[0] for r in changed.select(PART).distinct().collect()]  # at most ``parts`` numbers
        rest = old.where(F.col(PART).isin(parts) & F.col(self.key).isNotNull()).join(changed.select(self.key), self.key, "left_anti")
        # A row without a key keeps a part that lost all others, which Spark would otherwise leave as it was.
        marks = self.spark.range(self.parts).select(F.col("id").cast("int").alias(PART)).where(F.col(PART).isin(parts))
        rows = rest.unionByName(marks, allowMissingColumns=True)
        if stored is not None:
            rows = rows.unionByName(self._placed(stored.select(*columns)))
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            rows.select(*columns, PART).repartition(self.buckets, self.key).write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

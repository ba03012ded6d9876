"""Helpers shared by the corpus operators: table reads, stored steps, ordered cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.sources.sinks import materialize, work_dir

#: White space as the word rules of this package see it: space, tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"
#: Folders that ``stored`` made in this process and ``discard`` has not deleted, by name.
_steps: dict[str, str] = {}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def new_step(spark: SparkSession) -> Iterator[str]:
    """A new folder for a step, whose shuffle files are freed at once, as only its result is read again."""
    name = f"step-{uuid.uuid4().hex}"
    _steps[name] = f"{work_dir(spark)}/{name}"
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield _steps[name]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    The files outlive lost executors and cut the lineage of iterative steps.
    They stay, like Spark's checkpoints, until the folder is cleaned.
    """
    with new_step(df.sparkSession) as path:
        return materialize(df, df.sparkSession, path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in Spark's buckets of ``key``, so that joins by it leave these rows where they lie."""
    spark = df.sparkSession
    with new_step(spark) as path:
        name = path.split("/")[-1].replace("-", "_")
        df.write.bucketBy(partitions(spark), key).option("path", path).saveAsTable(name)
        rows = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
        return rows


def discard(steps: DataFrame | list[DataFrame]) -> None:
    """Delete the files of ``stored`` steps that nothing reads any more, and empty the list.

    Files that ``stored`` did not write in this process stay, whatever their folder is called.
    """
    for step in steps if isinstance(steps, list) else [steps]:
        jvm, conf = step.sparkSession._jvm, step.sparkSession._jsc.hadoopConfiguration()
        for name in {f.split("/")[-2] for f in step.inputFiles()} & _steps.keys():
            path = jvm.org.apache.hadoop.fs.Path(_steps.pop(name))
            path.getFileSystem(conf).delete(path, True)
    if isinstance(steps, list):
        steps.clear()


def words(text: Column) -> Column:
    """The words of a text, split on white space; an empty array for null or blank texts."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[ \\t-\\r]+"))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_ranges(df: DataFrame, by: str, name: str, pieces: int) -> DataFrame:
    """Add ``name``, the number of the range of ``by`` that a row falls in; nulls get -1.

    The cuts are approximate quantiles, so ranges hold about equally many rows
    however the values are spread.  Only the cuts reach the driver.
    """
    from pyspark.ml.feature import Bucketizer  # takes 45 MB, which tasks that import this module need not spend

    cuts = df.approxQuantile(by, [i / pieces for i in range(1, pieces)], 0.25 / pieces)
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol=f"{name}_of", outputCol=name, handleInvalid="keep")
    return (cut.transform(df.withColumn(f"{name}_of", F.col(by).cast("double"))).drop(f"{name}_of")
            .withColumn(name, F.when(F.col(by).isNull(), -1).otherwise(F.col(name).cast("int"))))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of stretches of an array, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with equal ``key`` from batches that are sorted by it.

    Memory holds one run and one batch at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column(key).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *((codes[1:] != codes[:-1]).nonzero()[0] + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            now = batch.column(key)[a].as_py()
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)

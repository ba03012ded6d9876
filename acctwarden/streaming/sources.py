"""Stream sources and the micro-batch sink pattern shared by the streaming jobs.

Micro-batch outputs are written to ``<out>/batch_id=<n>`` with overwrite,
so a batch retried after a failure replaces its own output and readers of
the whole folder see every batch exactly once.  State that outlives a batch
(accounts created, codes spent) is written the same way as per-batch
deltas, read back for later batches by partition pruning on ``batch_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctwarden.sources import schemas
from acctwarden.sources.sinks import work_dir


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table (a folder of files, or one file) with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent or "/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the session's checkpoint folder for one run of a streaming job."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_batches(spark: SparkSession, out: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows written by micro-batches (optionally only those before ``before``)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, out):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(out)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out, batch_id))

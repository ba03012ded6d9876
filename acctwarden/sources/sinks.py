"""Writers for next tables, side tables and exports.

Parquet tables cannot be updated in place, so every job writes the next
version of a table to a new path.  Writes overwrite only the path they are
given, which makes a retried job or micro-batch replace its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what a failed attempt left there.

    With ``sort_by``, rows are sorted within each file so Parquet min/max
    statistics let later key lookups skip row groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one JSON document per line, taken verbatim from ``column``."""
    df.select(column).write.mode("overwrite").text(path)


def materialize(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used where a nondeterministic column (random codes) must be seen
    identically by several outputs, and to keep recovery of a lost executor
    from recomputing a long plan.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream checkpoints write below it.  When
    the setting is absent on a local master (one machine, so a local folder
    is shared by every task) a fresh folder is created and set; on a cluster
    the job is refused rather than falling back to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        d = tempfile.mkdtemp(prefix="acctwarden-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")

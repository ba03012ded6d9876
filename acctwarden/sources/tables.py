"""Typed reads of stored tables and request logs, and schema evolution."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctwarden.sources import schemas

#: File footers read side by side.
FOOTERS_AT_ONCE = 16


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema``), so callers select what they need.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, name: str = "users") -> DataFrame:
    """Typed read of a stored table from a Parquet path with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str = "users",
    key: str | None = None,
    lower: int = 0,
    upper: int = 0,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Typed read of a stored table from a database, split on its key.

    The key defaults to ``id`` for users and ``user_id`` for tokens; Spark
    issues ``num_partitions`` range queries over ``[lower, upper]`` so the
    read is parallel.  Columns are cast to the declared types afterwards.
    """
    key = key or ("id" if name == "users" else "user_id")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions > 1:
        reader = (reader.option("partitionColumn", key)
                  .option("lowerBound", str(lower))
                  .option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return conform(df, schemas.TABLES[name])


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns, by name and in declared order, cast to their types."""
    lowered = {c.lower(): c for c in df.columns}
    return df.select([
        F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def evolve_schema(df: DataFrame, schema=schemas.USERS, defaults=None) -> DataFrame:
    """Bring an older table up to ``schema``.

    Declared columns come first in declared order, cast to their types; a
    missing column gets its declared default or null.  Columns the schema
    does not know are kept after them, never dropped.  Idempotent.
    """
    defaults = schemas.USER_DEFAULTS if defaults is None else defaults
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    known = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in known]
    return df.select(cols + extras)


def read_generations(spark: SparkSession, folder: str, schema=schemas.USERS, defaults=None) -> DataFrame:
    """One table from Parquet files that were written under several versions of ``schema``.

    Every file is resolved by its own footer, so a column may change its type
    and a default fills only what a file lacks, never a null that it holds.
    Files of one layout are read by one scan.  Columns that the schema does not
    know follow the declared ones by name, null where a file lacks them.
    """
    files = [unquote(f) for f in spark.read.schema(schema).parquet(folder).inputFiles()]
    with ThreadPool(FOOTERS_AT_ONCE) as pool:
        layouts = pool.map(lambda file: spark.read.parquet(file).schema, files)
    by_layout: dict[str, tuple[StructType, list[str]]] = {}
    for file, layout in zip(files, layouts):
        by_layout.setdefault(layout.json(), (layout, []))[1].append(file)
    parts = [evolve_schema(spark.read.schema(layout).parquet(*same), schema, defaults) for layout, same in by_layout.values()]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, spark.createDataFrame([], schema))
    declared = schema.fieldNames()
    return whole.select(*declared, *sorted(set(whole.columns) - set(declared)))


def distinct_requests(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per request number: rows sharing ``seq`` are copies of one request.

    Copies are identical rows, so this is a hash aggregate over the whole
    row with a map-side partial step: retried rows collapse before the
    shuffle and no per-key buffer is kept.  ``dedupe_requests`` reports
    request numbers whose copies disagree.
    """
    return df.distinct()

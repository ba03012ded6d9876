"""Joins that stay splittable when one key holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def own_shuffle(key: Column) -> Column:
    """``key`` as a new string value, for the small side of a join with hot keys.

    Adaptive execution splits a skewed join only where both sides come
    straight from a shuffle.  A side that was just grouped by the key is
    already partitioned and would be joined in place.  The new value has no
    known partitioning, so Spark shuffles that side (one row per key) again.
    """
    return F.concat(key, F.lit(""))

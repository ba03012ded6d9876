"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch is the sorted array of the ``k`` smallest 64-bit hashes of a text's
distinct shingles.  Sketches of the parts of a text merge into the sketch of
the union of their shingles, and two sketches estimate resemblance (Jaccard),
containment and the number of distinct shingles.  Everything is built from
column functions.

A text of fewer words than a shingle has one shingle, all its words.  Null and
blank texts have an empty sketch; two empty sketches resemble each other fully,
an empty and a filled one not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwarden.llm.common import partitions, read, with_ranges, words

SHINGLE = 5
SKETCH = 128


def with_shingles(df: DataFrame, text: str, name: str, length: int = SHINGLE) -> DataFrame:
    """Add ``name``: the hashes of all word shingles of ``text``, repeats included."""
    w = f"{name}_words"
    shingle = lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(length)))
    return (df.withColumn(w, F.transform(words(F.col(text)), lambda x: F.xxhash64(x)))
            .withColumn(name, F.when(F.size(w) < 1, F.array().cast("array<bigint>"))
                        .when(F.size(w) < length, F.array(F.xxhash64(w)))
                        .otherwise(F.transform(F.slice(w, 1, F.greatest(F.size(w) - (length - 1), F.lit(0))), shingle)))
            .drop(w))


def with_sketch(df: DataFrame, text: str, name: str, k: int = SKETCH, length: int = SHINGLE) -> DataFrame:
    """Add ``name``: the bottom-k sketch of ``text``."""
    s = f"{name}_shingles"
    return with_shingles(df, text, s, length).withColumn(name, smallest(F.array_distinct(s), k)).drop(s)


def smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH) -> Column:
    """The sketch of the union of two shingle sets."""
    return smallest(F.array_union(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Estimated Jaccard similarity: the share of the merged sketch that both hold."""
    both = merged(a, b, k)
    return (F.when(F.size(both) == 0, 1.0)
            .otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)))


def distinct_shingles(sketch: Column, k: int = SKETCH) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    top = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / top)


def containment(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Estimated share of the first set's shingles that the second holds too."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(df: DataFrame, key: str, tie: str, columns: list[str], name: str) -> DataFrame:
    """Add ``name``, a struct of ``columns`` of the next row by descending ``key``; the last row gets the first.

    Rows are cut into ranges of ``key`` and ordered range by range.  The first
    row of each range visits the range before it, so no window spans them all.
    Equal keys follow ``tie``; null keys come last.
    """
    cut = with_ranges(df, key, "range", 4 * partitions(df.sparkSession))
    first = (cut.groupBy("range").agg(F.max(F.struct(F.col(key).alias("k"), F.col(tie).alias("t"))).alias("top")))
    around = Window.orderBy(F.desc("range"))  # one row for each range
    last = F.min("range").over(Window.partitionBy())
    visits = first.select(F.col("top.k").alias("top_k"), F.col("top.t").alias("top_t"),
                          F.coalesce(F.lag("range").over(around), last).alias("visits"))
    seats = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), F.col("range")),
                                    F.when(F.col("visits").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("visits").alias("range")))))
    seated = (cut.join(F.broadcast(visits), F.col(key).eqNullSafe(F.col("top_k")) & (F.col(tie) == F.col("top_t")), "left")
              .withColumn("seat", F.explode(seats)).drop("range", "visits", "top_k", "top_t"))
    order = Window.partitionBy("seat.range").orderBy("seat.guest", F.desc_nulls_last(key), F.desc(tie))
    return (seated.withColumn(name, F.lead(F.struct(*columns)).over(order))
            .where(~F.col("seat.guest")).drop("seat"))


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of the characters by the beginning of the
    next document in descending ``doc_id`` order, which shows how the
    estimated resemblance follows a known change.
    """
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_sketch(docs, "text", "sketch").withColumn("tie", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_next(docs, "doc_id", "tie", ["text", "sketch"], "next").withColumn(
        "edited", F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next.text", F.lit(1), half)))
    done = with_sketch(pairs, "edited", "edited_sketch")
    return done.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("shingles"))

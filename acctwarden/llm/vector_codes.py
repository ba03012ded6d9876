"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers, floor(scale * x), and are cut into equal parts, one
codebook for each part position.  Distances are taken between Walsh-Hadamard
transforms of the parts, in integers throughout: the squared difference of two
transforms is exactly their width times that of the parts.  Most of it lies in a few
slow coefficients, so differences are added up in order of sequency and an entry is
dropped as soon as its sum reaches that of the best entry so far.

Codebooks are refined by moving each entry to the rounded-down mean of its parts.
As the transform is linear, the sums are taken over transforms and only the sums are
turned back.  A codebook is one small row; the vectors are read where they lie, and
only one partial sum for each entry and task is shuffled.

Vectors that are null or hold a null, NaN or infinite component are left out.
Shorter vectors count as ending in zeros.  Entries without parts stay as they are; of equally
near entries the first is taken.  With repeated ids the smaller vector comes first.  An empty table gives no
rows.  Components may reach about 2 ** 28 / scale in size; beyond that Spark reports
an overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.llm.common import read, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096.0


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def div(a: Column, b: Column | int) -> Column:
    """Whole-number division, rounded down, for a positive ``b``."""
    b = F.lit(b).cast("long") if isinstance(b, int) else b
    return F.call_function("div", a - F.pmod(a, b), b)


def sequency_order(width: int) -> list[int]:
    """Places of the transform's coefficients by the number of sign changes of their functions."""
    bits = width.bit_length() - 1
    return [int(f"{k ^ k >> 1:0{bits}b}"[::-1], 2) if bits else 0 for k in range(width)]


def butterflies(values: Column, width: int) -> Column:
    """The Walsh-Hadamard transform in natural order; ``width`` is a power of two."""
    def step(a: Column, _: Column) -> Column:
        even, odd = F.filter(a, lambda x, i: i % 2 == 0), F.filter(a, lambda x, i: i % 2 == 1)
        return F.concat(F.zip_with(even, odd, lambda x, y: x + y), F.zip_with(even, odd, lambda x, y: x - y))

    return F.aggregate(F.array(*map(F.lit, range(width.bit_length() - 1))), values, step) if width > 1 else values


def picked(values: Column, places: list[int]) -> Column:
    return let(values, lambda v: F.transform(F.array(*map(F.lit, places)), lambda i: F.get(v, i)))


def spectrum(part: Column, width: int) -> Column:
    """Transform of a part of ``width`` numbers, slowest functions first."""
    return picked(butterflies(part, width), sequency_order(width))


def restored(spectra: Column, width: int) -> Column:
    """The part, or the sum of parts, behind a transform or the sum of transforms."""
    order = sequency_order(width)
    natural = picked(spectra, [order.index(i) for i in range(width)])
    return F.transform(butterflies(natural, width), lambda x: div(x, width))


def nearest(part: Column, entries: Column, width: int) -> Column:
    """(distance times width, number) of the first of the entries nearest to ``part``; all are transforms."""
    cuts = sorted({0, -(-width // 4), -(-width // 2), width})

    def distance(entry: Column, best: Column, so_far: Column, stretch: int = 0) -> Column:
        """Null once the sum has reached ``best``."""
        if stretch == len(cuts) - 1:
            return so_far
        for j in range(cuts[stretch], cuts[stretch + 1]):
            gap = part[j] - entry[j]
            so_far = so_far + gap * gap
        return let(so_far, lambda s: F.when(s < best, distance(entry, best, s, stretch + 1)))

    def better(held: Column, entry: Column) -> Column:
        found = distance(entry["spectrum"], held["distance"], F.lit(0).cast("long"))
        return let(found, lambda d: F.when(d.isNull(), held).otherwise(F.struct(d.alias("distance"), entry["at"].alias("at"))))

    numbered = F.transform(entries, lambda e, i: F.struct(e.alias("spectrum"), i.alias("at")))
    return F.aggregate(numbered, F.struct(F.lit(2 ** 63 - 1).alias("distance"), F.lit(-1).alias("at")), better)


def matched(vectors: DataFrame, codebooks: DataFrame, width: int) -> DataFrame:
    """``vectors`` with ``found``, the nearest entry of each part."""
    with_books = vectors.withColumn("books", codebooks.scalar())
    return with_books.withColumn("found", F.transform("parts", lambda p, i: nearest(p, F.get("books", i), width))).drop("books")


def refined(vectors: DataFrame, codebooks: DataFrame, width: int, entries: int) -> DataFrame:
    """The codebooks after one round of assignment and averaging."""
    pairs = F.arrays_zip("parts", F.col("found.at").alias("at"))
    sums = (matched(vectors, codebooks, width).select(F.posexplode(pairs).alias("part", "pair"))
            .groupBy("part", F.col("pair.at").alias("at"))
            .agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("pair.parts")[j]).alias(f"s{j}") for j in range(width))))
    mean = F.transform(restored(F.array(*(f"s{j}" for j in range(width))), width), lambda x: div(x, F.col("n")))
    means = sums.select((F.col("part") * entries + F.col("at")).alias("key"), spectrum(mean, width).alias("mean"))
    table = means.agg(F.map_from_entries(F.collect_list(F.struct("key", "mean"))).alias("means")).withColumn("books", codebooks.scalar())
    return table.select(F.transform("books", lambda es, p: F.transform(
        es, lambda e, i: F.coalesce(F.col("means")[p * entries + i], e))).alias("books"))


def compressed(vectors: DataFrame, id_column: str, vector: str, label: str, parts: int = PARTS, entries: int = ENTRIES,
               rounds: int = ROUNDS, scale: float = SCALE) -> tuple[DataFrame, DataFrame]:
    """(id, label, codes, error) of each vector, and the codebooks as one row of whole numbers by part and entry.

    ``codes`` holds the number of the nearest entry for each part and ``error`` the
    squared distance to these entries.
    """
    value = F.col(vector)
    kept = vectors.where(value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = -(-(kept.agg(F.max(F.size(value))).first()[0] or 1) // parts)
    width = 1 << (length - 1).bit_length()
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    places = F.array(*map(F.lit, range(width)))
    cut = let(whole, lambda v: F.transform(F.array(*map(F.lit, range(parts))), lambda p: spectrum(
        F.transform(places, lambda j: F.when(j < length, F.coalesce(F.get(v, p * length + j), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))), width)))
    rows = stored(kept.select(F.col(id_column).alias("id"), F.col(label).alias("label"), cut.alias("parts")))

    first = rows.orderBy(F.asc_nulls_last("id"), "parts").limit(entries)
    seeds = first.agg(F.sort_array(F.collect_list(F.struct(F.col("id").isNull().alias("last"), "id", "parts"))).alias("seeds"))
    books = stored(seeds.select(F.transform(F.array(*map(F.lit, range(parts))), lambda p: F.transform(
        "seeds", lambda s: F.get(s["parts"], p))).alias("books")))
    for _ in range(rounds):
        books = stored(refined(rows, books, width, entries))
    error = F.aggregate("found.distance", F.lit(0).cast("long"), lambda a, d: a + d)
    coded = matched(rows, books, width).select("id", "label", F.col("found.at").alias("codes"), div(error, width).alias("error"))
    plain = books.select(F.transform("books", lambda es: F.transform(es, lambda e: F.slice(restored(e, width), 1, length))).alias("books"))
    return coded, plain


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the error of each label."""
    coded, books = compressed(read(spark, root, "embeddings"), "vec_id", "embedding", "label")
    rows = stored(coded)
    of_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = F.transform(F.flatten(F.flatten("books")), lambda x: x.cast("string"))
    digest = books.select(F.sha2(F.array_join(numbers, ","), 256))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (rows.join(of_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", digest.scalar().alias("codebooks_sha256")))

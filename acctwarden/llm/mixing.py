"""Mixing sources to target weights by entropy balancing.

Among all document rates that give each source its target number of words, the
ones with the least relative entropy to taking every document once are
exponentially tilted: a document is taken ``exp(multiplier * size)`` times, up to
the cap on repeats.  A source that must grow repeats its long documents, one that
must shrink gives them up first, and so as many documents as possible are taken
about once.  The multipliers, one for each source, solve a convex dual problem by
Newton steps.  A step is a grouped aggregate over the numbers of documents of each
source and size, and no per-source value reaches the driver.

Rates then become whole copies: each document keeps the whole part, and the
remainders are settled within small groups by carrying the open balance from
document to document, largest first, so a source ends near its target.

Everything is built from DataFrame functions.  Null sources form a source of
their own; null texts have size 0 and are never taken.  Repeated rows are
decided one by one.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, read, stored, words

#: A document is taken at most this often.
REPEATS = 3
#: Documents settled together when rates are rounded.
GROUP = 256


def capped_targets(sizes: DataFrame, cap: float = REPEATS) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size, weight).

    Targets share the total size by weight.  A source stops at ``cap`` times its
    size and the excess goes to the others by weight, until none is above.
    The sources that stop are those with the smallest ``cap * size / weight``,
    so one ordered pass finds them all.
    """
    limit = cap * F.col("source_size")
    # One row for each source: the ordering window holds names and sums, no documents.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = sizes.withColumn("level", level).withColumn("stops", level * F.col("weight") >= limit)
    open_level = F.min(F.when(~F.col("stops"), F.struct(limit / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    return (ranked.withColumn("open", open_level.getField("level"))
            .withColumn("target", F.when(F.col("stops"), limit).otherwise(F.col("open") * F.col("weight")))
            .drop("level", "stops", "open"))


def tilted(multiplier: Column, size: Column, cap: float) -> Column:
    """How often a document of ``size`` words is taken."""
    return F.least(F.lit(float(cap)), F.exp(multiplier * size))


def multipliers(cells: DataFrame, targets: DataFrame, cap: float = REPEATS, tolerance: float = 1e-9,
                steps: int = 100) -> DataFrame:
    """The dual solution: (source, multiplier) with sum(rows * size * min(cap, exp(multiplier * size))) = target.

    ``cells`` holds (source, size, rows): how many documents of a source have a size.
    Each multiplier stays between bounds that the steps narrow; a Newton step that
    leaves them is replaced by their middle.
    """
    held = F.col("size") * F.col("rows")
    ends = cells.where("size > 0").groupBy(F.col("source").alias("of")).agg(F.min("size").alias("least"), F.sum(held).alias("all"))
    ratio = F.col("target") / F.col("all")
    # At these bounds even the shortest documents reach the cap, or fall to the share that is wanted of all.
    high = F.when(ratio > 1, F.log(F.lit(float(cap))) / F.col("least") * (1 + 1e-9)).otherwise(0.0)
    low = F.when(ratio < 1, F.log(F.greatest(ratio, F.lit(1e-300))) / F.col("least")).otherwise(0.0)
    now = stored(targets.join(ends, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "target", low.alias("low"), high.alias("high"),
        F.when(ratio >= cap * (1 - 1e-12), high).otherwise(0.0).alias("multiplier")))
    exact = lambda x: F.sum(x.cast("decimal(38,9)")).cast("double")  # the same in any order of rows
    at, wanted = F.col("multiplier"), F.col("target")
    for _ in range(steps):
        joined = cells.join(now.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        rate = tilted(at, F.col("size"), cap)
        moments = joined.groupBy("source", "target", "low", "high", "multiplier").agg(
            exact(held * rate).alias("mass"), exact(F.when(rate < cap, held * rate * F.col("size")).otherwise(0.0)).alias("slope"))
        off = F.abs(F.col("mass") - wanted) / F.greatest(wanted, F.lit(1.0))
        short = F.col("mass") < wanted
        bounds = moments.select("source", "target", "multiplier", "mass", "slope", off.alias("off"),
                                F.when(short, at).otherwise(F.col("low")).alias("low"), F.when(short, F.col("high")).otherwise(at).alias("high"))
        newton = at + F.log(wanted / F.col("mass")) * F.col("mass") / F.col("slope")
        inside = (F.col("slope") > 0) & (F.col("mass") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.col("off") <= tolerance, at).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        before, now = now, stored(bounds.select("source", "target", "low", "high", step.alias("multiplier"), "off"))
        discard(before)
        if (now.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return now.select("source", "multiplier")


def copies(rated: DataFrame, order: list[str], cap: int = REPEATS) -> DataFrame:
    """Replace ``rate`` by whole ``copies``; ``rated`` holds source, size and the ``order`` columns.

    Groups are drawn by hash within a source and hold about ``GROUP`` rows, so
    a source of any size spreads over many tasks.
    """
    # Rounding up leaves rates such as 2.9999999999 at their whole number.
    rate = F.least(F.lit(float(cap)), F.round("rate", 9))
    counts = rated.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    placed = rated.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    group = F.pmod(F.xxhash64(*order), F.col("groups"))
    item = F.struct((-F.col("size")).alias("first"), *[F.col(c) for c in order],
                    F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("part"))
    gathered = placed.groupBy("source", group.alias("group")).agg(F.sort_array(F.collect_list(item)).alias("items"))

    def settle(state: Column, x: Column) -> Column:
        size = -x["first"]
        due = state["due"] + x["part"] * size
        extra = (x["part"] > 0) & (size > 0) & (due * 2 >= size)
        return F.struct((due - F.when(extra, size).otherwise(0)).cast("double").alias("due"),
                        F.concat(state["extra"], F.array(extra.cast("int"))).alias("extra"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<int>").alias("extra"))
    done = gathered.withColumn("extra", F.aggregate("items", start, settle)["extra"])
    row = done.select("source", F.explode(F.arrays_zip("items", "extra")).alias("x"))
    return row.select("source", (-F.col("x.items.first")).alias("size"), *[F.col(f"x.items.{c}") for c in order],
                      (F.col("x.items.whole") + F.col("x.extra")).alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, mark): each document's number of words; ``mark`` tells texts of one id apart."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       F.xxhash64("text").alias("mark"))


def source_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for (source, source_size): ``cycle`` repeated over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def mix(docs: DataFrame, weigh=source_weights, cap: int = REPEATS) -> DataFrame:
    """Per document of ``docs`` (doc_id, source, text): size, its source's size and target, and copies to take."""
    rows = stored(sized(docs))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = stored(capped_targets(weigh(totals), cap))
    cells = stored(rows.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")))
    goals = stored(goals.join(multipliers(cells, goals, cap).withColumnRenamed("source", "of"),
                              F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    rate = F.when(F.col("size") > 0, tilted(F.col("multiplier"), F.col("size"), cap)).otherwise(0.0)
    rated = (rows.join(goals.select(F.col("source").alias("of"), "multiplier"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", rate).drop("of", "multiplier"))
    taken = copies(rated, ["doc_id", "mark"], cap)
    return (taken.join(goals.select(F.col("source").alias("of"), "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def mixed_documents(docs: DataFrame, weigh=source_weights, cap: int = REPEATS) -> DataFrame:
    """The rows of ``docs`` repeated as the mix takes them, with all their columns.

    Rows with the same id and text carry the same number of copies in total as
    the mix gives them together.
    """
    plan = stored(mix(docs, weigh, cap).groupBy("doc_id", "source", "mark")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("copies")))
    plan = plan.select(*[F.col(c).alias(f"plan_{c}") for c in plan.columns])
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")  # keeps the columns apart
    on = (F.col("doc_id").eqNullSafe(F.col("plan_doc_id")) & F.col("source").eqNullSafe(F.col("plan_source"))
          & (F.xxhash64("text") == F.col("plan_mark")))
    each = Window.partitionBy("plan_doc_id", "plan_source", "plan_mark").orderBy("plan_mark")
    alone = docs.join(plan.where("plan_rows = 1"), on).withColumn("plan_row", F.lit(1))
    repeated = docs.join(plan.where("plan_rows > 1"), on).withColumn("plan_row", F.row_number().over(each))
    share = F.expr("plan_copies div plan_rows + if(plan_row <= plan_copies % plan_rows, 1, 0)").cast("int")
    return (alone.unionByName(repeated).withColumn("plan_copy", F.explode(F.array_repeat(F.lit(0), share)))
            .select("row.*"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The mix over all documents: words taken from each, with its source's size and target."""
    done = mix(read(spark, root, "documents"))
    return done.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")

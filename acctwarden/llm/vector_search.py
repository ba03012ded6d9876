"""Exact top-k search by inner product with MaxScore pruning.

A vector is a sparse text-like document: its dimensions are terms, its whole
components their weights.  For each query the terms split into essential and
non-essential ones: the bounds of the non-essential terms together stay below
the score of the k-th best row so far, so a row without an essential term
cannot enter the result.  Only rows on essential postings are scored, and the
other terms are probed, strongest first, while a row can still win.

Queries and rows are cut into blocks of bounded size; each pair of blocks is
one task's work and returns its own best rows, which a last ranking merges.
Null vectors and vectors with a null, NaN or infinite component take no part.
Missing trailing components count as zero.  Rows that share the query's id are
the query's own.  Equal scores rank by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwarden.llm.common import read, stored

QUERY_BLOCK = 1_000
ROW_BLOCK = 10_000
#: Rows scored together; the k-th best score rises from one chunk to the next.
CHUNK = 2_048
#: Queries scored together.
TOGETHER = 256


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the matrix of their vectors."""
    ids = table.column("id").to_numpy()
    lists = table.column("vector").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), max(lengths.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def best(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows of a block for each query, as score * rows + places left; -inf where there are fewer.

    ``postings`` holds one line of weights for each term.  Such a key orders by
    score and then by the smaller id.
    """
    size = len(ids)
    bounds = np.maximum(0.0, np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)))
    order = np.argsort(bounds, axis=1)  # weakest terms first
    reach = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
    rank = np.argsort(order, axis=1)
    top, floor = np.full((len(queries), k), -np.inf), np.full(len(queries), -np.inf)
    for at in range(0, size, CHUNK):
        chunk = postings[:, at:at + CHUNK]
        spare = (reach < floor[:, None]).sum(axis=1)  # terms that together cannot lift a row to the floor
        left = np.where(spare > 0, np.take_along_axis(reach, np.maximum(spare - 1, 0)[:, None], axis=1)[:, 0], 0.0)
        essential = rank >= spare[:, None]
        score = np.where(essential, queries, 0.0) @ chunk
        score[own[:, None] == ids[None, at:at + CHUNK]] = -np.inf
        if spare.any():  # probe the other terms where a row can still win
            asked, rows = np.nonzero(score + left[:, None] >= floor[:, None])
            exact = score[asked, rows] + np.einsum("ij,ij->i", np.where(essential, 0.0, queries)[asked], chunk.T[rows])
            score = np.full_like(score, -np.inf)
            score[asked, rows] = exact
        keys = score * size + (size - 1 - np.arange(at, at + chunk.shape[1]))
        keys[score < floor[:, None]] = -np.inf
        top = np.partition(np.concatenate([top, keys], axis=1), -k, axis=1)[:, -k:]
        floor = np.floor(top.min(axis=1) / size)
    return top


def searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), dtype=np.int64)]
        if queries.num_rows and rows.num_rows:
            asked, wanted = matrix(queries)
            ids, vectors = matrix(rows)
            width = max(wanted.shape[1], vectors.shape[1])
            wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
            postings = np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T)
            for at in range(0, len(asked), TOGETHER):
                top = best(wanted[at:at + TOGETHER], asked[at:at + TOGETHER], ids, postings, k)
                query, place = np.nonzero(np.isfinite(top))
                score, after = np.divmod(top[query, place].astype(np.int64), len(ids))
                found.append(np.stack([asked[at + query], ids[len(ids) - 1 - after], score]))
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))})
    return search


def top_rows(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of the largest inner product for each query; both inputs hold (id, vector of whole numbers)."""
    asked, there = math.ceil(queries.count() / QUERY_BLOCK) or 1, math.ceil(rows.count() / ROW_BLOCK) or 1
    block = lambda df, mine, n, other, m: (
        df.withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>"))))
    left = block(queries.dropDuplicates(["id"]), "query_block", asked, "row_block", there).groupBy("query_block", "row_block")
    right = block(rows, "row_block", there, "query_block", asked).groupBy("query_block", "row_block")
    found = left.cogroup(right).applyInArrow(searcher(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(df: DataFrame, id_column: str, vector: str, scale: float) -> DataFrame:
    """(id, vector) with components floor(scale * x); rows with missing or non-finite components are left out."""
    value = F.col(vector)
    sound: Callable[[Column], Column] = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (df.where(F.col(id_column).isNotNull() & value.isNotNull() & F.forall(value, sound))
            .select(F.col(id_column).alias("id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every id divisible by 20."""
    rows = stored(whole_vectors(read(spark, root, "embeddings"), "vec_id", "embedding", 64.0))
    return top_rows(rows.where("id % 20 = 0"), rows, 20).select("query_id", "rank", "vec_id", "score")

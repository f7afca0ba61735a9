"""Exact search for the vectors with the largest inner products.

Each task holds, for every dimension, the components of its vectors in order. All
queries read these lists together, each from its best end. What a query has read of a
vector, with the worst and the best value that unread components may have, bounds the
vector's score from below and above. Vectors whose upper bound stays under the k-th
best lower bound are dropped; the others get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genomeframe.llm.tables import kept, numbered

QUERIES_PER_PASS = 4096
# Queries that read the lists at the same time.
QUERIES_TOGETHER = 256
# Parts of each list after which queries compare bounds.
DEPTHS = (0.5, 0.8)


class SortedLists:
    """Integer vectors with one sorted list of their components for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.values = np.sort(vectors, axis=0)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, ids and scores of all vectors that may be among a query's ``k``
        best, given that ``k`` others already score ``least`` or more."""
        count, ids, vectors = len(self.ids), self.ids, self.vectors
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        for depth in DEPTHS if count > k else ():
            read = max(1, int(count * depth))
            top, bottom = self.values[count - read], self.values[read - 1]
            lower = (rising @ np.where(vectors >= top, vectors, self.values[0]).T
                     + falling @ np.where(vectors <= bottom, vectors, self.values[-1]).T)
            lower[query_ids[:, None] == ids] = -np.inf
            if len(ids) >= k:
                least = np.maximum(least, np.partition(lower, -k, axis=1)[:, -k])
            upper = rising @ np.maximum(vectors, top).T + falling @ np.minimum(vectors, bottom).T
            left = (upper >= least[:, None]).any(0)
            ids, vectors = ids[left], vectors[left]
        scores = queries @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        return row, ids[place], scores[row, place]


def _first(number: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best of every query, in order."""
    order = np.lexsort((ids, -scores, number))
    number, ids, scores = number[order], ids[order], scores[order]
    rank = np.arange(len(number)) - np.searchsorted(number, number)
    return [part[rank < k] for part in (number, ids, scores)]


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL and hold finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors of every query.

    Both tables hold ``vec_id`` and ``embedding``; a component x counts as
    floor(256 x). Ties go to the smaller ``vec_id``. Rows with the query's own id
    are no candidates. Vectors that are NULL or hold NULL, NaN or infinite
    components take no part, nor do those of another length than the query. A
    query that stands more than once counts once; different vectors under one id
    are queries of their own, each with its ``k`` rows.
    Queries travel to the tasks in passes of a bounded number.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))

    candidates = whole(vectors)
    asked = kept(numbered(whole(queries).distinct(), [], ["vec_id"], "number"))
    passes = [_one_pass(candidates, asked.where(
        (F.col("number") >= start) & (F.col("number") < start + QUERIES_PER_PASS)).collect(), k)
        for start in range(0, max(1, asked.count()), QUERIES_PER_PASS)]
    best = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionAll, passes).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _one_pass(candidates: DataFrame, rows: list, k: int) -> DataFrame:
    numbers = np.array([row.number for row in rows], np.int64)
    own_ids = np.array([row.vec_id for row in rows], np.int64)
    vectors = [np.array(row.vector, float) for row in rows]
    lengths = np.array([len(vector) for vector in vectors], np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(sizes):
                same = batch.filter(pa.array(sizes == length))
                lists = SortedLists(same.column("vec_id").to_numpy(), _matrix(same.column("vector")))
                # The k-th best score of each query so far; others must reach it.
                least = np.full(len(numbers), -np.inf)
                last = np.flatnonzero(np.bincount(found[0], minlength=len(numbers)) >= k)
                least[last] = found[2][np.searchsorted(found[0], last) + k - 1]
                asked = np.flatnonzero(lengths == length)
                for start in range(0, len(asked), QUERIES_TOGETHER):
                    own = asked[start:start + QUERIES_TOGETHER]
                    row, ids, scores = lists.best(
                        own_ids[own], np.stack([vectors[i] for i in own]), k, least[own])
                    more = _first(own[row], ids, scores, k)
                    found = [np.append(a, b) for a, b in zip(found, more)]
                found = _first(*found, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers[found[0]]), pa.array(own_ids[found[0]]), pa.array(found[1]),
             pa.array(found[2].astype(np.int64))], names=["number", "query_id", "vec_id", "score"])

    return candidates.mapInArrow(scan, "number bigint, query_id bigint, vec_id bigint, score bigint")

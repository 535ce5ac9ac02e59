"""Exact search of the highest inner products with a pair of cover trees.

Queries and candidates are both held in trees of balls.  The product of any query
in one ball and any candidate in another is bounded by their centres and radii, so a
pair of balls is skipped when that bound is below the worst k-th score
that the ball's queries already have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.corpus import read_table
from cobuy.llm.vectors import as_matrix, is_complete

#: Queries that are broadcast at once; more queries take further passes over the candidates.
QUERY_BLOCK = 16_384
LEAF_ROWS = 256
#: A ball that would need more halves of its radius than this to be covered is not divided.
MOST_CHILDREN = 32


@dataclass
class Ball:
    """A node of a cover tree: every row of ``rows`` lies within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Ball:
    """Balls within balls: each level's centres lie apart by over half of the radius above and cover its rows."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]] if centre is None else centre
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    ball = Ball(rows, centre, float(distance.max()))
    if len(rows) <= LEAF_ROWS or ball.radius == 0:
        return ball
    left, parts = rows, []
    while len(left) and len(parts) < MOST_CHILDREN:
        middle = centre if not parts else points[left[0]]
        near = np.linalg.norm(points[left] - middle, axis=1) <= ball.radius / 2
        parts.append((left[near], middle))
        left = left[~near]
    if not len(left):
        ball.children = [cover_tree(points, part, middle) for part, middle in parts if len(part)]
    return ball


class BestScores:
    """The ``k`` best candidates of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.tree = cover_tree(queries)
        self.worst = np.full(len(queries), -np.inf)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))  # query, candidate id, score

    def _compare(self, q: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        left, right = self.queries[q], points
        if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2 ** 53:
            scores = left @ right.T  # whole numbers, so doubles are exact
        else:
            exact = [[int(x) for x in row] for row in right]
            scores = np.array([[sum(int(a) * b for a, b in zip(x, y)) for y in exact] for x in left], object)
            scores = np.clip(scores, -2 ** 63, 2 ** 63 - 1)
        at, c = np.nonzero((scores >= self.worst[q][:, None]) & (ids[None, :] != self.query_ids[q][:, None]))
        if not len(at):
            return
        new = (q[at], ids[c], scores[at, c].astype(np.int64))
        query, candidate, score = (np.concatenate(x) for x in zip(self.found, new))
        order = np.lexsort((candidate, -score, query))
        query, candidate, score = query[order], candidate[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        keep = rank < self.k
        last = rank == self.k - 1
        self.worst[query[last]] = score[last]
        self.found = query[keep], candidate[keep], score[keep]

    def search(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Offer a block of candidates to all queries."""
        pairs = [(self.tree, cover_tree(points))]
        while pairs:
            a, b = pairs.pop()
            bound = (a.centre @ b.centre + np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius
                     + a.radius * b.radius)
            if bound + 1 + 1e-9 * abs(bound) < self.worst[a.rows].min():
                continue
            if a.children and (a.radius >= b.radius or not b.children):
                pairs += [(child, b) for child in a.children]
            elif b.children:
                pairs += sorted(((a, child) for child in b.children), key=lambda p: a.centre @ p[1].centre)
            else:
                for i in range(0, len(b.rows), LEAF_ROWS):
                    part = b.rows[i:i + LEAF_ROWS]
                    self._compare(a.rows, ids[part], points[part])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, ``id_col`` and score: the ``k`` highest inner products of each query.

    Components become whole numbers, floor(``scale`` x component).  Ties go to the smaller
    id, and a query never meets a row with its own id.  Only vectors of the same length are compared, and
    vectors that are null, empty or hold a null or non-finite number take no part.
    Scores outside the range of a long are held at its ends.
    """
    session = vectors.sparkSession
    rows = lambda df: df.where(is_complete(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    asked, candidates = rows(queries).dropDuplicates(["id"]), rows(vectors)
    blocks = max(1, -(-asked.count() // (QUERY_BLOCK * 3 // 4)))
    whole = lambda column: np.floor(scale * as_matrix(column))

    def search(shared):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = {len(part["vector"].iloc[0]): BestScores(whole(part["vector"]), part["id"].to_numpy(), k)
                    for _, part in shared.value.groupby(shared.value["vector"].map(len))}
            for batch in batches:
                for size, part in batch.groupby(batch["vector"].map(len)):
                    if size in best:
                        best[size].search(part["id"].to_numpy(), whole(part["vector"]))
            for b in best.values():
                query, candidate, score = b.found
                yield pd.DataFrame({"query_id": b.query_ids[query], "id": candidate, "score": score})
        return run

    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        shared = session.sparkContext.broadcast(part)
        scores = candidates.mapInPandas(search(shared), "query_id long, id long, score long")
        found = scores if found is None else found.unionByName(scores)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth id, among all vectors."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))

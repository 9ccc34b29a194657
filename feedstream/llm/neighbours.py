"""Search for the vectors with the largest inner product, by learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few links between them.
A small classifier learns which part a vector belongs to. It then places every vector in a
part, sends each query to its most probable parts, and all vectors there are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.llm.tables import saved

#: Vectors that the partitions are fitted on, at most. Every vector is indexed and searched.
SAMPLE = 6_000
#: Vectors and queries that meet in one group of a task: they bound its memory.
BLOCK, QUERIES = 4_096, 1_024
MOST_PARTS = 256


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, skip_same: bool) -> np.ndarray:
    found = []
    for at in range(0, len(queries), 500):
        scores = queries[at : at + 500] @ vectors.T
        if skip_same:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(found)


def balanced_cut(links: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """The part of each node of a graph, given its neighbours: parts differ in size by a
    twentieth at most, and nodes move to where most of their neighbours are."""
    n = len(links)
    most = -(-n * 21 // (20 * parts))
    both = np.concatenate([links.ravel(), np.repeat(np.arange(n), links.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(n), links.shape[1]), links.ravel()])
    # Grow the first parts along the graph, so that they start out connected.
    order, seen = [], np.zeros(n, bool)
    for seed in range(n):
        queue = [] if seen[seed] else [seed]
        seen[seed] = True
        while queue:
            order += queue
            near = np.unique(links[queue])
            queue = near[~seen[near]].tolist()
            seen[queue] = True
    part = np.empty(n, np.int64)
    part[order] = np.arange(n) * parts // n
    for _ in range(rounds):
        votes = np.bincount(ends * parts + part[both], minlength=n * parts).reshape(n, parts)
        gain = votes.max(1) - votes[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)].tolist():
            to = int(np.argmax(np.where(sizes < most, votes[i], -1)))
            if votes[i, to] > votes[i, part[i]]:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
    return part


class Router:
    """A softmax classifier from vectors to parts, and how many parts a query must visit."""

    def __init__(self, sample: np.ndarray, parts: int, recall: float, k: int):
        held = np.arange(len(sample)) % 10 == 0
        fit, test = sample[~held], sample[held]
        scale = 1 / np.sqrt((fit**2).sum(1).mean())
        self.weights, self.bias = np.zeros((sample.shape[1], parts)), np.zeros(parts)
        part = balanced_cut(_nearest(fit, fit, 10, True), parts)
        x, wanted = fit * scale, np.eye(parts)[part]
        speed = 0.0
        for _ in range(200):
            slope = x.T @ (self._softmax(x) - wanted) / len(x) + 1e-5 * self.weights
            speed = 0.9 * speed - 8 * slope
            self.weights = self.weights + speed
        self.weights *= scale
        placed = self.order(fit)[:, 0]
        visits, near = self.order(test), _nearest(test, fit, k, False)
        rank = np.argsort(visits, 1)[np.arange(len(test))[:, None], placed[near]]
        reached = [(rank < m).mean() for m in range(1, parts + 1)]
        self.visits = 1 + next((m for m, r in enumerate(reached) if r >= recall), parts - 1)

    def _softmax(self, x: np.ndarray) -> np.ndarray:
        out = x @ self.weights
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights), axis=1, kind="stable")


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(id, vector) of rows whose vector is neither null nor zero and holds only finite
    numbers. Of rows with equal ids, the smallest vector counts; of vectors of different
    lengths, those of the most frequent one."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col(key).isNotNull() & finite).groupBy(F.col(key).alias("id")).agg(F.min(x).alias("vector"))
    rows = saved(rows, "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (length[0].n if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's k best of one block. Products are added in one fixed order, so equal
    vectors score equal."""
    out = []
    if len(queries) and len(vectors):
        vectors = vectors.combine_chunks().sort_by("id")
        queries = queries.combine_chunks()
        ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
        v = np.ascontiguousarray(_matrix(vectors["vector"].combine_chunks()).T)
        q = _matrix(queries["vector"].combine_chunks())
        for at in range(0, len(own), 64):
            scores = np.zeros((len(own[at : at + 64]), len(ids)))
            for d in range(len(v)):
                scores += q[at : at + 64, d, None] * v[d]
            scores[own[at : at + 64, None] == ids] = -np.inf
            for query, row in zip(own[at : at + 64], scores, strict=True):
                least = -np.partition(-row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
                close = np.flatnonzero((row >= least) & (row > -np.inf))
                best = close[np.argsort(-row[close], kind="stable")[:k]]  # ids ascend
                out.append((np.full(len(best), query), ids[best], row[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the largest inner
    product that are found for each query, its own id left out; ties go to the smaller id.

    `queries` holds ids of `vectors`. Both tables' other columns are ignored. Vectors that
    are null, zero or not finite take no part, nor do queries without a usable vector. A
    query visits as many parts as gave `recall` on held-out vectors of the sample.
    """
    rows = usable(vectors, key, column)
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    parts = int(min(MOST_PARTS, max(1, n // BLOCK), max(1, len(sample) // 20)))
    router = Router(np.array(sample.tolist()), parts, recall, k) if parts > 1 else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = router.order(_matrix(batch.column("vector")))[:, : router.visits]
            yield batch.append_column("parts", pa.array(order.astype(np.int32).tolist(), pa.list_(pa.int32())))

    schema = "id bigint, vector array<double>, parts array<int>"
    placed = rows.select(F.col("id").cast("long"), "vector")
    placed = placed.mapInArrow(place, schema) if router else placed.withColumn("parts", F.array(F.lit(0)))
    placed = saved(placed, "placed")
    asked = placed.join(queries.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
    base = placed.select("id", "vector", F.col("parts")[0].alias("part"))
    asked = asked.select("id", "vector", F.explode("parts").alias("part"))
    # A part with many vectors or queries is split into blocks, each of which meets all of the other side.
    blocks = lambda df, size, name: df.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = F.broadcast(blocks(base, BLOCK, "b").join(blocks(asked, QUERIES, "q"), "part"))  # one row for each part, 256 at most
    spread = lambda df, own, other: df.join(sizes, "part").select(
        "id", "vector", "part", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
    ).toDF("id", "vector", "part", own, other)
    by = ("part", "b", "q")
    found = (
        spread(asked, "q", "b").groupBy(*by).cogroup(spread(base, "b", "q").groupBy(*by))
        .applyInArrow(lambda asked, own: _best(asked, own, k), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

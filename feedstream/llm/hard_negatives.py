"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integers, though they come from fast float32 matrix products: components are
reduced modulo small primes, so that no product is rounded, and the signed score is rebuilt from
its remainders (Chinese remaindering).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.llm.tables import partitions, saved

PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Components multiplied at once: 64 * 510 ** 2 is below 2 ** 24, the limit of exact float32 sums.
COLUMNS = 64
#: Vectors and anchors that meet in one group of a task, and those scored at once.
BLOCK, ANCHORS, AT_ONCE = 131_072, 32_768, (256, 8_192)
#: Longer scaled vectors would give scores beyond 64 bits.
LONGEST = 2.0**28


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The integer inner products of the rows of two int32 matrices, as int64."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), np.int64)
    length = lambda m: math.sqrt((m.astype(np.float64) ** 2).sum(1).max())
    largest = length(left) * length(right) + 1
    out, product, digit = None, 1, None
    for prime in PRIMES:
        parts = (
            _remainders(left[:, c : c + COLUMNS], prime) @ _remainders(right[:, c : c + COLUMNS], prime).T
            for c in range(0, max(1, left.shape[1]), COLUMNS)
        )
        found = sum(p.astype(np.int64) for p in parts)
        if out is None:
            out = digit = found % prime
        else:
            # The next digit of the score, written with the primes as its bases.
            digit = (found - out % prime) % prime * pow(product, -1, prime) % prime
            out = out + digit * product
        product *= prime
        if product > 4 * largest:
            # Scores use less than half of the range, so the last digit tells the sign.
            return np.where(digit > prime // 2, out - product, out)
    raise ValueError(f"scores up to {largest:.3g} need more primes")


def _first_of_each(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among their row's k highest, ties to the smaller column, in that order."""
    order = np.lexsort((columns, -scores, rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def _matrix(batch: pa.Table, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("ints").to_pylist()), np.int32).reshape(len(batch), dim)


def _blocks(anchors: pa.Table, vectors: pa.Table) -> Iterator[tuple]:
    """(anchor slice, vector ids, scores, same label, other row) for blocks of a group. Columns stand
    in the order of vector ids."""
    if not len(anchors) or not len(vectors):
        return
    vectors = vectors.sort_by("vec_id")
    dim = anchors.column("dim")[0].as_py()
    for v in range(0, len(vectors), AT_ONCE[1]):
        part = vectors.slice(v, AT_ONCE[1])
        ids, labels, right = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part, dim)
        for a in range(0, len(anchors), AT_ONCE[0]):
            own = anchors.slice(a, AT_ONCE[0])
            same = own.column("label").to_numpy()[:, None] == labels
            other = own.column("vec_id").to_numpy()[:, None] != ids
            yield own, ids, exact_products(_matrix(own, dim), right), same, other


def _best_positives(k: int):
    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        for own, ids, scores, same, other in _blocks(anchors, vectors):
            least = np.iinfo(np.int64).min
            scores = np.where(same & other, scores, least)
            # The k-th highest score of each row: only what reaches it can be among the first k.
            edge = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else least
            rows, columns = np.nonzero((scores >= edge) & same & other)
            take = _first_of_each(rows, columns, scores[rows, columns], k)
            rows, columns = rows[take], columns[take]
            found.append(np.column_stack([own.column("vec_id").to_numpy()[rows], ids[columns], scores[rows, columns]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T, strict=True)))

    return search


def _near_negatives(k: int, share: tuple[int, int]):
    part, whole = share

    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        for own, ids, scores, same, _ in _blocks(anchors, vectors):
            positives = own.column("positives").to_pylist()
            ends = np.array([(min(p["score"] for p in ps), max(p["score"] for p in ps)) for ps in positives])
            rows, columns = np.nonzero(~same & (scores <= ends[:, 1:]) & (whole * scores >= part * ends[:, :1]))
            values = scores[rows, columns]
            order = np.lexsort((columns, -values, rows))
            columns, values = columns[order], values[order]
            starts = np.searchsorted(rows[order], np.arange(len(own) + 1))
            for row, (anchor, ps) in enumerate(zip(own.column("vec_id").to_pylist(), positives, strict=True)):
                mine = slice(starts[row], starts[row + 1])
                down = -values[mine]
                for p in ps if len(down) else ():
                    at = np.searchsorted(down, -p["score"])
                    best = slice(mine.start + at, min(mine.start + at + k, mine.stop))
                    near = whole * values[best] >= part * p["score"]
                    n = int(near.sum())
                    found.append(np.column_stack([np.full(n, anchor), np.full(n, p["id"]), np.full(n, p["score"]), ids[columns[best]][near], values[best][near]]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(found).T, strict=True)))

    return search


def _whole_numbers(scale: float):
    """Rows with their vectors as floor(scale * x); those that take no part are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, label, vector in zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
                if not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(values).all() and np.linalg.norm(values) < LONGEST:
                    rows.append((i, label, len(values), values.astype(np.int32).tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["vec_id", "label", "dim", "ints"])

    return convert


def _ranked(found: DataFrame, by: list[str], score: str, ids: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), ids)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor, *, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (4, 5), scale: float = 256.0
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that
    reach `share` of the positive's score but not more than all of it.

    `vectors` has vec_id, label (whole numbers) and embedding; `is_anchor` is a condition on
    it. A score is the integer inner product of vectors turned into floor(scale * x). An anchor's positives are its best-scoring other
    rows of the same label. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score. Anchors without positives or
    negatives in range give no rows.

    Rows with a null vec_id, label, vector or component, or a component that isn't finite, take no part, nor
    do scaled vectors of a length of 2**28 or more. Vectors are compared with those of as many components; of rows that
    share a vec_id, one takes part.

    Every anchor meets every row, in blocks: both sides are dealt evenly over groups of a
    bounded size, and a group returns only each anchor's best.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor"))
    # The conversion works on three columns; anchors are known by their ids again afterwards.
    whole = usable.drop("anchor").mapInArrow(_whole_numbers(scale), "vec_id bigint, label bigint, dim int, ints binary")
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "dim", "ints")).alias("r")).select("vec_id", "r.*")
    rows = saved(one, "vectors")
    chosen = usable.where("anchor").select("vec_id").distinct()
    anchors = saved(rows.join(chosen, "vec_id", "left_semi"), "anchors")
    parts = max(partitions(spark), -(-rows.count() // BLOCK))
    groups = -(-anchors.count() // ANCHORS)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1))).alias(name)
    dealt = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int").alias(name)
    key = ["dim", "part", "group"]
    right = rows.select("*", dealt(parts, "part"), every(groups, "group")).groupBy(*key)
    meet = lambda left, search, schema: left.select("*", every(parts, "part"), dealt(groups, "group")).groupBy(*key).cogroup(right).applyInArrow(search, schema)

    found = meet(anchors, _best_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = saved(anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")
    found = meet(anchors, _near_negatives(negatives, share), "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    best = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Pack tokenized documents into training sequences of a fixed number of tokens.

Pieces are packed best-fit, longest first, each partition on its own. Nearly full sequences
are done; the others go on as items themselves into fewer partitions, where they are packed
again, until one partition holds them all or another round would hardly save any. Only lengths
are packed; the pieces themselves are joined to their places at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tables import saved
from feedstream.llm.tokens import encoder
from feedstream.llm.words import slices

#: Items that one task packs at a time: it bounds a task's memory, at about a hundred bytes each.
ITEMS = 50_000
#: A sequence with at most this share of its tokens free is done.
SLACK = 1 / 128
#: Rounds go on while each saves at least this share of the sequences that are not full.
GAIN = 1 / 100


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, key: str = "doc_id") -> DataFrame:
    """`key`, piece, start, length and ids (little-endian unsigned 32-bit) of every piece.

    A document is its text's token ids and then the id `end`; a null text is empty. One
    longer than `capacity` is cut into pieces of that length, the first of which may be
    shorter. Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        last = np.array([end], "<u4").tobytes()
        for batch, texts in slices(batches):
            rows, pieces, starts, ids = [], [], [], []
            for row, own in enumerate(encode([t.decode() for t in texts])):
                own += last
                at, piece = 0, 0
                stop = (len(own) // 4) % capacity or capacity
                while at < len(own) // 4:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at)
                    ids.append(own[4 * at : 4 * stop])
                    at, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=[key, "piece", "start", "length", "ids"],
            )

    kind = dict(docs.dtypes)[key]
    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms: there is a bin with room for r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, own, made = capacity, made, made + 1
        bins[i] = own
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    return bins


def _merge(table: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack rows of (used, items), which are bins already, into fewer such rows."""
    table = table.combine_chunks()
    used = table["used"].to_numpy()
    bins = best_fit(used, capacity)
    order = np.argsort(bins, kind="stable")
    lists = table["items"].chunk(0).take(pa.array(order))
    counts = np.bincount(bins[order], np.diff(lists.offsets.to_numpy())).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(counts)))
    items = lists.flatten()
    lengths = items.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[ends[:-1]], counts)
    fields = [items.field("item"), items.field("length"), pa.array(offsets, pa.int64())]
    packed = pa.StructArray.from_arrays(fields, fields=list(items.type))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.bincount(bins, used).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), packed)], names=["used", "items"]
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """`pieces` with sequence_id and offset (in place of any such columns), from their `length`.

    Every piece lies in one sequence, offsets have no gaps, and no sequence exceeds
    `capacity`. Lengths must be from 1 to `capacity`. An empty table gives an empty one.
    """

    def round_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= ITEMS:
                yield _merge(pa.Table.from_batches(held), capacity)
                held, n = [], 0
        if n:
            yield _merge(pa.Table.from_batches(held), capacity)

    carried = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*carried).alias("piece"), F.col("length").cast("long").alias("length"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "pieces")
    item = F.struct(F.col("row").alias("item"), "length", F.lit(0).cast("long").alias("offset"))
    left = rows.select(F.col("length").alias("used"), F.array(item).alias("items"))
    done, n = [], left.count()
    while True:
        parts = max(1, -(-n // ITEMS))
        bins = saved(left.repartition(parts).mapInArrow(round_, left.schema), "sequences")
        full = F.col("used") >= capacity * (1 - SLACK)
        before, n = n, bins.where(~full).count()
        if parts == 1 or n > before * (1 - GAIN):
            break
        done.append(bins.where(full))
        left = bins.where(~full)
    sequences = reduce(DataFrame.unionByName, [*done, bins]).withColumn("sequence_id", F.monotonically_increasing_id())
    places = sequences.select("sequence_id", F.explode("items").alias("i")).select(F.col("i.item").alias("row"), "sequence_id", "i.offset")
    return rows.join(places, "row").select("piece.*", "sequence_id", "offset")

"""Find and remove long passages that occur more than once in a collection of documents.

Every document is cut into blocks: stretches of neighbouring windows that share their smallest
phrase hash (the block's anchor), so equal passages fall into equal blocks wherever they stand.
Equal blocks are counted. Where blocks of one anchor differ, their single windows are counted
too. Counting finds every repeated window without a pass through the texts in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tables import saved
from feedstream.llm.words import mix, sequence_hashes, slices, sliding_minimum, word_hashes

_SPANS = "array<struct<start:bigint,count:bigint>>"


def _windows(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For every window of all texts: its text, place, hash, anchor, and if the anchor's
    phrase stands in it twice."""
    words, first = word_hashes(texts)
    phrase = max(1, length // 4)
    inside = length - phrase + 1
    hashes = sequence_hashes(words, length)
    phrases = sequence_hashes(words, phrase)
    anchors = sliding_minimum(phrases, inside) if len(hashes) else phrases[:0]
    twice = np.zeros(len(hashes), np.int8)
    for i in range(inside if len(hashes) else 0):
        twice += phrases[i : i + len(hashes)] == anchors
    own = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), own)
    place = np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own)
    at = first[:-1][text] + place
    return text, place, hashes[at], anchors[at], twice[at] > 1, inside


def _blocks(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            text, place, hashes, anchors, twice, inside = _windows(texts, length)
            if not len(text):
                continue
            new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))))
            count = np.diff(np.append(new, len(text)))
            order = np.arange(len(text)) - np.repeat(new, count)
            block = np.add.reduceat(mix(hashes + mix(order.astype(np.uint64))), new)
            loops = np.maximum.reduceat(twice, new) | (count > inside)
            rows = batch.select(["doc_id", "version"]).take(pa.array(text[new]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(place[new]), pa.array(count), pa.array(anchors[new].view(np.int64)), pa.array(block.view(np.int64)), pa.array(loops)],
                names=["doc_id", "version", "start", "count", "anchor", "block", "loops"],
            )

    return cut


def _edges(length: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            text, place, hashes, anchors, _, _ = _windows(texts, length)
            begin = np.searchsorted(text, np.arange(len(texts)))
            spans = batch.column("spans")
            own = np.repeat(np.arange(len(texts)), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
            at = np.repeat(begin[own] + start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            rows = batch.select(["doc_id", "version"]).take(pa.array(text[at]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(place[at]), pa.array(anchors[at].view(np.int64)), pa.array(hashes[at].view(np.int64))],
                names=["doc_id", "version", "start", "anchor", "window"],
            )

    return look


def versions(docs: DataFrame) -> DataFrame:
    """doc_id, version and text. Rows that share an id are told apart by a hash of the text."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """doc_id, version and spans (start, count) of windows of `length` words whose words also
    start anywhere else in the collection, the same document included.

    Words are runs of characters other than ASCII white space. Documents without a repeated
    window, null, empty and short ones among them, have no row. Repeated rows are places of
    their own, so all of their windows are repeated.
    """
    texts = versions(docs)
    kind = dict(docs.dtypes)["doc_id"]
    key = f"doc_id {kind}, version bigint"
    blocks = saved(texts.mapInArrow(_blocks(length), f"{key}, start bigint, count bigint, anchor bigint, block bigint, loops boolean"), "blocks")
    known = blocks.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("differ"), F.max("loops").alias("loops")
    )
    known = known.where("n > 1 or loops").select("anchor", (F.col("differ") | (F.col("n") == 1)).alias("edge"))
    hits = saved(blocks.drop("block", "loops").join(known, "anchor"), "factors")
    span = F.struct("start", "count")
    edges = hits.where("edge").groupBy("doc_id", "version").agg(F.collect_set(span).alias("spans"))
    same = lambda a, b: (a["doc_id"].eqNullSafe(b["doc_id"])) & (a["version"] == b["version"])
    looked = texts.join(edges, same(texts, edges)).select(texts["doc_id"], texts["version"], "text", "spans")
    windows = saved(looked.mapInArrow(_edges(length), f"{key}, start bigint, anchor bigint, window bigint"), "windows")
    again = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    found = windows.join(again, ["anchor", "window"]).select("doc_id", "version", F.struct("start", F.lit(1).cast("long").alias("count")).alias("span"))
    factors = hits.where("not edge").select("doc_id", "version", span.alias("span"))
    return factors.unionByName(found).groupBy("doc_id", "version").agg(F.collect_set("span").cast(_SPANS).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and text: the words left when every word under a repeated
    window is removed, joined by one space. One row for each row of `docs`; null texts are
    empty ones. Windows are judged on the input, so no copy of a passage stays."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            total, removed, left = [], [], []
            for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                total.append(len(words))
                kept, at = [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    kept += words[at : span["start"]]
                    at = max(at, span["start"] + span["count"] + length - 1)
                kept += words[at:]
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    texts, spans = versions(docs), repeated_windows(docs, length)
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["version"] == spans["version"])
    joined = texts.join(spans, same, "left").select(texts["doc_id"], "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_removed bigint, text string")

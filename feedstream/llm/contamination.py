"""Find documents that hold passages of benchmark items, by winnowing.

A window is 13 consecutive words of an item. Of the hashes of all short phrases in a window,
the smallest is its fingerprint. Equal windows have equal fingerprints, so a document that
shares any window with an item also shares a fingerprint with it. Only documents with a
shared fingerprint are looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.repeats import versions
from feedstream.llm.tables import broadcast_if_small, saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of these characters part words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


_WINDOWS = "array<struct<at:int,length:int,window:struct<a:bigint,b:int>>>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def split_words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII; none in a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _places(n: Column, length: int) -> Column:
    """Where windows of a length start among n words, from 1."""
    return F.when(n >= length, F.sequence(F.lit(1), n - length + 1)).otherwise(F.array().cast("array<int>"))


def _runs(values: Column, length: int, join: Callable[..., Column]) -> Column:
    """`join` of each value and the `length` - 1 after it, or as many as there are."""
    return let(values, lambda v: F.transform(v, lambda x, i: join(x, *[F.get(v, i + j) for j in range(1, length)])))


def fingerprints(words: Column, length: int) -> Column:
    """The smallest phrase hash of each window of `length` words, without repeats.

    Words are compared in lower case, whatever their letters, which is coarser than windows
    are. The last words give some fingerprints more, of shorter phrases.
    """
    phrase = (length + 2) // 3
    hashes = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    hashes = _runs(hashes, phrase, F.xxhash64) if phrase > 1 else hashes
    return F.array_distinct(_runs(hashes, length - phrase + 1, F.least) if length > phrase else hashes)


def _windows(words: Column, length: int) -> Column:
    key = lambda w: F.struct(F.xxhash64(w).alias("a"), F.hash(w).alias("b"))
    return let(words, lambda w: F.transform(_places(F.size(w), length), lambda i: F.struct((i - 1).alias("at"), F.lit(length).alias("length"), key(F.slice(w, i, length)).alias("window"))))


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """doc_id, version, n_words, n_hit, items (ids as sorted strings) and contaminated for
    every row of `docs`.

    A window is `length` consecutive words of an item; an item with fewer words, but not
    none, is one window. A document's word is hit if it lies in any place where a window
    occurs. A document is contaminated if words are hit, and at least `least_share` of all.
    Null texts have no words. Repeated rows are judged alike; of items with one id, all
    texts count; items without an id are left out.
    """
    own = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item"), split_words(lower_ascii(F.col("text"))).alias("words"))
    own = saved(own.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(length))), "items")
    lengths = sorted(r[0] for r in own.select("length").distinct().collect())  # `length` numbers at most
    of_length = lambda make, kind: F.coalesce(*[F.when(F.col("length") == n, make(F.col("words"), n)) for n in lengths], F.array().cast(kind))
    prints = saved(own.select(F.explode(of_length(fingerprints, "array<bigint>")).alias("print")).distinct(), "prints")
    windows = own.select("item", F.explode(of_length(_windows, _WINDOWS)).alias("w")).groupBy("w.window").agg(F.collect_set("item").alias("items"))
    windows = saved(windows, "windows")

    texts = versions(docs)
    marks = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.flatten(F.array(*[fingerprints(w, n) for n in lengths], F.array().cast("array<bigint>"))).alias("prints"))
    rows = saved(texts.select("doc_id", "version", let(split_words(F.col("text")), marks).alias("m")).select("doc_id", "version", "m.*"), "marked")
    likely = rows.select("doc_id", "version", F.explode("prints").alias("print"))
    likely = saved(likely.join(broadcast_if_small(prints), "print", "left_semi").select("doc_id", "version").distinct(), "likely")
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])
    near = texts.join(broadcast_if_small(likely), same(texts, likely), "left_semi")
    all_windows = lambda w: F.flatten(F.array(*[_windows(w, n) for n in lengths], F.array().cast(_WINDOWS)))
    found = near.select("doc_id", "version", F.explode(let(split_words(lower_ascii(F.col("text"))), all_windows)).alias("w"))
    found = found.select("doc_id", "version", "w.*").join(broadcast_if_small(windows), "window")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["end"], x["at"] + x["length"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(seen["end"], x["at"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    hits = found.groupBy("doc_id", "version").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    rows = rows.join(hits, same(rows, hits), "left").select(
        rows["doc_id"], rows["version"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words")))

"""Compare two message logs, reading little more than once what is equal in both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that a log is cut into by message id, and those that each differing part is cut into.
PARTS = 4096

_FIELDS = ("topic", "key", "value", "publish_time", "properties")


def _encoded(name: str) -> Column:
    """A field as bytes, so that two values are equal if and only if their bytes are."""
    column = F.col(name)
    if name == "publish_time":
        column = F.unix_micros(column).cast("string")
    if name == "properties":
        # Entries in order of their names; lengths keep names and values apart.
        size = lambda v: F.coalesce(F.octet_length(v).cast("string"), F.lit("-"))
        entry = lambda e: F.concat(size(e["key"]), F.lit(" "), size(e["value"]), F.lit(" "), e["key"], F.coalesce(e["value"], F.lit("")))
        column = F.concat(F.lit("{"), F.array_join(F.transform(F.array_sort(F.map_entries(column)), entry), ""))
    column = column.cast("binary")
    size = F.coalesce(F.octet_length(column).cast("string"), F.lit("-"))
    return F.concat(size.cast("binary"), F.lit(b" "), F.coalesce(column, F.lit(b"")))


def _part(level: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), "message_id"), F.lit(PARTS)).cast("int")


def _sums(log: DataFrame, by: list[str]) -> DataFrame:
    """For each part, sums of its messages' hashes, which don't depend on their order."""
    hashed = log.select(*by, *[F.xxhash64(F.lit(seed), "message_id", "_all").alias(f"h{seed}") for seed in (1, 2)])
    halves = [half for h in ("h1", "h2") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftright(h, 32))]
    return hashed.groupBy(*by).agg(F.struct(F.count("*"), *map(F.sum, halves)).alias("_sums"))


def _differing(original: DataFrame, copy: DataFrame, by: list[str]) -> DataFrame:
    """Parts whose sums differ, or that only one log has."""
    both = _sums(original, by).unionByName(_sums(copy, by))
    return both.groupBy(*by).agg(F.count("*").alias("n"), F.min("_sums").alias("low"), F.max("_sums").alias("high")).where("n = 1 or low <> high").select(*by)


def compare_logs(original: DataFrame, copy: DataFrame) -> DataFrame:
    """message_id, topic and difference of every message that two logs do not share.

    `difference` is 'missing' (only in the original), 'added' (only in the copy) or 'changed'
    (another topic, key, value, publish_time or set of properties). Nulls equal each other, and
    null differs from empty. Copies of a message within a log count once. Of two
    topics, the greater one is named.

    Both logs are cut into parts by message id, and parts with equal sums of hashes are done. The others are
    cut again, and only what still differs is matched by id. So logs with few
    differences shuffle little, and logs with many are matched whole. A message that is stored
    more often in one log than in the other makes its part differ, but gives no row.
    """
    parts = [_part(1).alias("_part"), _part(2).alias("_leaf")]
    logs = [log.select("message_id", "topic", F.concat(*map(_encoded, _FIELDS)).alias("_all"), *parts) for log in (original, copy)]
    wide = F.broadcast(_differing(*logs, ["_part"]))  # at most PARTS rows
    logs = [log.join(wide, "_part", "left_semi") for log in logs]
    leaves = _differing(*logs, ["_part", "_leaf"])
    sides = [
        log.join(leaves, ["_part", "_leaf"], "left_semi").select("message_id", "topic", F.sha2("_all", 256).alias(side))
        for log, side in zip(logs, ("old", "new"), strict=True)
    ]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("message_id").agg(F.max("topic").alias("topic"), F.max("old").alias("old"), F.max("new").alias("new"))
    difference = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "added").when(F.col("old") != F.col("new"), "changed")
    return rows.select("message_id", "topic", difference.alias("difference")).where("difference is not null")

"""Judge page addresses by allow and block rules on hosts and paths.

A host's labels are reversed (`a.example.org` becomes `org.example.a.`), so a host and all
its subdomains fill one interval of the sorted order, and intervals of different rules
either nest or are apart. Addresses and rules are dealt out by ranges of that order and
sorted; one sweep over each range then keeps a stack of the rule hosts it is inside of.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedstream.llm.tables import partitions

#: Split points are estimated from about so many rows; they shape only the balance of the tasks.
SPLIT_SAMPLE = 20_000
_LAST = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What stands after the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower
    case; empty without `://` or url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://` or url."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one range in sorted order, a rule before the addresses that it covers."""
    stack: list[tuple[str, list]] = []
    part = None
    for batch in batches:
        rules, verdicts = [], []
        columns = [batch.column(c).to_pylist() for c in ("_part", "_key", "_path", "_rule", "_verdict", "_prefix")]
        for at, key, path, rule, verdict, prefix in zip(*columns, strict=True):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            found = None
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((prefix, rule, verdict))
            else:
                fits = [(len(r), r, v) for _, own in stack for p, r, v in own if path.startswith(p)]
                found = max(fits, default=None)
            rules.append(found and found[1])
            verdicts.append(found and found[2])
        kept = batch.append_column("_found", pa.array(rules, pa.string())).append_column("_judged", pa.array(verdicts, pa.string()))
        yield kept.filter(pc.is_null(batch.column("_rule"))).select(["_row", "_found", "_judged"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of `pages`, with `host`, `path`, `rule` and `verdict` in place of any
    columns of these names.

    `rules` holds host, path and verdict. A rule fits its host and all subdomains if the
    path starts with the rule's; of several, the longest wins (then the greatest by text).
    Addresses that no rule fits, null ones included, have a null `rule` and the `default`
    verdict. Rules with a null in any column are ignored. Repeated rows stay repeated.
    """
    spark = pages.sparkSession
    carried = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    urls = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in carried], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).alias("_row")
    )
    # Within one host, rows are ordered by a hash: a host with very many rows is then cut as well.
    urls = urls.select(
        "_row", reversed_host(F.col("_row.host")).alias("_key"), F.col("_row.path").alias("_path"),
        F.hex(F.xxhash64("_row")).alias("_salt"),
    )
    place = F.concat("_key", F.lit("\x00"), "_salt")
    share = min(1.0, SPLIT_SAMPLE / max(1, pages.count()))
    sample = sorted(r[0] for r in urls.sample(share, 1).select(place).collect())  # about SPLIT_SAMPLE rows
    n = partitions(spark)
    splits = sorted({sample[len(sample) * i // n] for i in range(1, n)}) if sample else []
    before = lambda x: F.size(F.filter(F.array(*map(F.lit, splits)), lambda s: s <= x)) if splits else F.lit(0)
    hosts = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.lower("host").alias("host"), F.col("path").alias("_prefix"), F.concat("host", "path").alias("_rule"), F.col("verdict").alias("_verdict")
    ).withColumn("_key", reversed_host(F.col("host")))
    covers = F.sequence(before(F.col("_key")), before(F.concat("_key", F.lit(_LAST))))
    events = urls.withColumn("_part", before(place)).unionByName(
        hosts.withColumn("_part", F.explode(covers)).drop("host"), allowMissingColumns=True
    )
    swept = (
        events.repartition(n, "_part")
        .sortWithinPartitions("_part", "_key", F.col("_rule").isNull())
        .mapInArrow(_sweep, StructType([urls.schema["_row"]]).add("_found", "string").add("_judged", "string"))
    )
    return swept.select("_row.*", F.col("_found").alias("rule"), F.coalesce("_judged", F.lit(default)).alias("verdict"))

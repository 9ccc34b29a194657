"""Group documents whose sets of word pairs overlap by a given share.

Each distinct set gets a SetSketch: registers that hold the smallest of exponentially spread
hashes on a logarithmic scale, cut off at both ends. Sketches of parts merge by taking the
greater register, and the share of equal registers follows the overlap. Bands of registers
bring likely pairs together, a likelihood over all registers drops the unlikely ones, and
the full sets decide about the rest.

Sets that resemble a large group without belonging to it are not compared with all its members.
What a whole group shares is common; a set that has too little of it for a link needs a
member that shares some of its rare shingles too, and few do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.graph import components
from feedstream.llm.tables import saved
from feedstream.llm.words import lower_ascii, mix, sequence_hashes, slices, word_hashes

#: A pair that overlaps by 0.8 misses all bands once in 300,000 times.
BANDS, ROWS = 32, 5
BASE = 1.001
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: In bands of so many sets at most, all may be compared.
FEW = 16
#: A shingle is rare if so many sets at most hold it, of those that large bands leave apart.
RARE = 32
#: Overlaps that the likelihood is computed for.
_GRID = np.linspace(0, 1, 101)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words; of a shorter text, its
    whole sequence."""
    words, first = word_hashes([lower_ascii(t) for t in texts])
    runs = sequence_hashes(words, size)
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        else:
            yield sequence_hashes(words[start:stop], stop - start) if stop > start else runs[:0]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, none of them empty: floor(1 - log(x) / log(BASE)) of the
    smallest exponential x, between 0 and 65535."""
    values = np.concatenate(sets)
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    least = np.empty((len(_SEEDS), len(sets)), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least[i] = np.minimum.reduceat(values * seed, begins)
    x = -np.log1p(-(least.T.astype(float) + 0.5) / 2.0**64) / 20  # the rate that the scale is centred for
    return np.clip(np.floor(1 - np.log(x) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The overlap of sets under which their registers are most likely, given the sets' sizes."""
    greater, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - greater - less
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, fewer = chance(u - v * _GRID), chance(v - u * _GRID)
    with np.errstate(divide="ignore", invalid="ignore"):
        log = lambda n, p: np.where(n == 0, 0.0, n * np.log(np.maximum(p, 1e-12)))
        return _GRID[np.argmax(log(greater, more) + log(less, fewer) + log(equal, 1 - more - fewer), axis=1)]


def _sketched(shingle: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sets = list(shingle_sets(texts, shingle))
            full = [i for i, s in enumerate(sets) if len(s)]
            sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            registers: list[bytes | None] = [None] * len(sets)
            if full:
                for i, r in zip(full, sketches([sets[i] for i in full]), strict=True):
                    registers[i] = r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "version"]).columns, pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(registers, pa.binary())],
                names=["doc_id", "version", "n_shingles", "sum_a", "sum_b", "registers"],
            )

    return sketch


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), "<u2").reshape(len(batch), BANDS, ROWS)
        keys = np.repeat(mix(np.arange(BANDS, dtype=np.uint64))[None], len(batch), 0)
        for r in range(ROWS):
            keys = mix(keys + registers[:, :, r])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), batch.column("node").take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], names=["band", "node"]
        )


def _likely(least: float):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(len(batch), -1) for c in ("r_a", "r_b"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                yield batch.filter(pa.array(likely_overlap(a, b, n_a, n_b) >= least)).select(["a", "b"])

    return judge


def _sets(shingle: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts, shingle)]
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets)))], names=["node", "members"]
            )

    return build


def _full_sets(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """(node, members) of the wanted nodes."""
    wanted = wanted.select("node").distinct().join(nodes.select("node", "first.*"), "node")
    wanted = texts.join(wanted, ["doc_id", "version"]).dropDuplicates(["node"]).select("node", "text")
    return saved(wanted.mapInArrow(_sets(shingle), "node bigint, members array<bigint>"), "sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    # Sets whose sizes differ too much cannot overlap enough.
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("n_a", "n_b") * 100 >= percent * F.greatest("n_a", "n_b"))
    # 160 registers err by 0.03 at this overlap: five times that is left as a margin.
    likely = saved(both.mapInArrow(_likely(percent / 100 - 0.16), "a bigint, b bigint"), "likely")
    sets = _full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")), nodes, texts, shingle)
    common = F.size(F.array_intersect("set_a", "set_b"))
    enough = 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)
    return saved(likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(enough).select("a", "b"), "confirmed")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of bands that hold several components, with theirs and the band's largest."""
    crowd = saved(members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "crowd")
    largest = crowd.groupBy("band", "component").count().groupBy("band").agg(F.max(F.struct("count", "component")).alias("m"), F.count("*").alias("parts"))
    return crowd.join(largest.where("parts > 1").select("band", F.col("m.component").alias("largest")), "band")


def _across(crowd: DataFrame, possible: Column | None = None) -> DataFrame:
    """Pairs (a, b) of each band between a component that is not its largest and any other."""
    side = lambda name: crowd.where("node <> hub").select("band", "largest", *(F.col(c).alias(f"{c}_{name}") for c in crowd.columns if c not in ("band", "largest")))
    pairs = side("a").where("component_a <> largest").join(side("b").drop("largest"), "band")
    pairs = pairs.where("component_a <> component_b and (component_b = largest or node_a < node_b)")
    pairs = pairs if possible is None else pairs.where(possible)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(node, size, common, rare): how many shingles each set has, how many of them are common, and the rare ones."""
    held = sets.select("node", F.explode("members").alias("shingle"))
    common = held.groupBy("shingle").count().where(F.col("count") > RARE).select("shingle", F.lit(True).alias("often"))
    own = held.join(common, "shingle", "left").groupBy("node").agg(
        F.count("*").alias("size"), F.count("often").alias("common"), F.collect_list(F.when(F.col("often").isNull(), F.col("shingle"))).alias("rare")
    )
    return saved(own, "rare")


def _possible(crowd: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) across components that can overlap enough: they share no more common shingles
    than either has, so most need to share rare ones too, by which they are found."""
    enough = lambda shared: (100 + percent) * (shared + F.least("common_a", "common_b")) >= percent * (F.col("size_a") + F.col("size_b"))
    # Few sets have so many common shingles that these alone can do.
    smallest = crowd.groupBy("band").agg(F.min("size").alias("smallest"))
    able = (100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("smallest"))
    pairs = _across(crowd.join(smallest, "band").where(able).drop("smallest"), enough(F.lit(0)))

    groups = crowd.groupBy("node").agg(F.min("component").alias("component"), F.max(F.col("component") != F.col("largest")).alias("stray"))
    held = saved(rare.join(groups, "node").select("node", "size", "common", "component", "stray", F.explode("rare").alias("shingle")), "held")
    side = lambda name: held.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in held.columns if c != "shingle"))
    met = side("a").where("stray_a").join(side("b"), "shingle").where("component_a <> component_b and (not stray_b or node_a < node_b)")
    met = met.groupBy("node_a", "node_b", "size_a", "size_b", "common_a", "common_b").agg(F.count("*").alias("shared")).where(enough(F.col("shared")))
    return pairs.unionByName(met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Two documents are linked if the sets of their runs of `shingle` words, A-Z in lower case,
    overlap by `percent` of their union or more. component_id is the smallest id that can be
    reached over links, and kept marks the document of that id. A text without words is
    linked with nothing; a null one counts as such. Rows that share an id are one document
    with the links of all its texts. Rows without an id are linked with nothing and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = "doc_id bigint, version bigint, n_shingles bigint, sum_a bigint, sum_b bigint, registers binary"
    rows = saved(texts.mapInArrow(_sketched(shingle), sketched), "sketches")
    # Equal sets go on as one node, with the smallest of their documents.
    equal = ["n_shingles", "sum_a", "sum_b"]
    known = rows.where("n_shingles > 0 and doc_id is not null")
    nodes = known.groupBy(*equal).agg(F.min(F.struct("doc_id", "version")).alias("first"), F.min("registers").alias("registers"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    # All texts of one id are one document, so their sets are linked.
    ids = known.groupBy("doc_id").agg(F.min("version").alias("least"), F.max("version").alias("greatest")).where("least <> greatest").select("doc_id")
    shared = saved(known.join(ids, "doc_id").join(nodes.select(*equal, "node"), equal).select("doc_id", "node").distinct(), "shared-ids")
    same = shared.join(shared.groupBy("doc_id").agg(F.min("node").alias("b")), "doc_id").where("node <> b").select(F.col("node").alias("a"), "b")

    # In each band, all are compared with one node: a star, not all pairs. Bands choose by hash,
    # so a node meets many others of a large group, and one outlier cannot keep it apart.
    bands = saved(nodes.select("node", "registers").mapInArrow(_bands, "band bigint, node bigint"), "bands")
    stars = bands.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("band", "node"), "node"))["node"].alias("hub")).where("n > 1")
    members = saved(bands.join(stars, "band"), "members")
    pairs = members.where("node <> hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    links = _confirmed(pairs, nodes, texts, shingle, percent)

    # Where a band holds several components, those outside its largest one may have links to
    # others; within a component there is nothing left to find.
    crowd = _apart(members.where("n > 2"), links)
    few = _across(crowd.where(F.col("n") <= FEW))
    crowd = crowd.where(F.col("n") > FEW).select("band", "n", "hub", "node")
    rare = _rare_shingles(_full_sets(crowd, nodes, texts, shingle))
    crowd = saved(crowd.join(rare.select("node", "size", "common"), "node"), "crowd")
    # The set with the largest share of common shingles is the likeliest to be linked with the rest.
    centres = crowd.groupBy("band").agg(F.max(F.struct(F.col("common") / F.col("size"), "node"))["node"].alias("centre"))
    pairs = crowd.join(centres, "band").where("node <> centre").select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    links = links.unionByName(_confirmed(pairs, nodes, texts, shingle, percent))
    pairs = few.unionByName(_possible(_apart(crowd, links), rare, percent)).distinct()
    links = links.unionByName(_confirmed(pairs, nodes, texts, shingle, percent)).unionByName(same)

    grouped = nodes.join(components(links), "node", "left").select(*equal, F.col("first.doc_id").alias("_id"), F.coalesce("component", "node").alias("component"))
    grouped = saved(grouped, "grouped")
    least = grouped.groupBy("component").agg(F.min("_id").alias("component_id"))
    found = rows.join(grouped.join(least, "component").select(*equal, "component_id"), equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))

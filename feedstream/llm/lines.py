"""Remove lines that repeat an earlier line of the collection, up to a few changed characters.

How many characters may differ grows with the line: a tenth of it, or the square root of its
length where that is less. If two lines differ by 2h + 1 edits at most, their first or their
last halves differ by h at most. So of h + 1 segments of that half, one stands unchanged in the
other line, shifted by no more places than segments lie before it. Every distinct line is
indexed by its segments and looks up the substrings of its own that can be segments of a line
no longer than itself. Lines that meet are compared character by character.

There are two ways to look up. By default, DataFrame joins do it, without Python workers; a line
looks up half as many substrings as it has characters or more, and all of them are shuffled. With
`in_tasks`, only lines are: those of similar length come to one task, which indexes a bounded part of them in
numpy and lets the others pass by.
Both find the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.contamination import let
from feedstream.llm.repeats import versions
from feedstream.llm.tables import saved
from feedstream.llm.words import mix

#: A task indexes lines of twice so many characters at most.
GROUP_CHARS = 10_000_000
#: Characters, look-ups or pairs that a task works on at once.
BLOCK = 500_000
_BASE = 0x9E3779B97F4A7C15
_CELLS = 1000


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def edits_allowed(length: Column) -> Column:
    """By how many edits a line may differ from one of the given length or longer: the largest
    odd number up to a tenth and up to the square root of the length."""
    return (2 * F.floor((F.least(length / 10, F.sqrt(length)) - 1) / 2) + 1).cast("int")


def _keys(line: Column, edits: Column, min_chars: int, shifts: bool) -> Column:
    """Keys of the segments that lines with so many allowed edits are indexed by, read from
    `line`, from its start and from its end; with `shifts`, from all places they can be at."""
    half = (edits / 2).cast("int")
    shortest = F.greatest(F.lit(min_chars), 10 * edits, edits * edits)
    plan = F.struct(edits.alias("edits"), half.alias("last"), (shortest / 2 / (half + 1)).cast("int").alias("size"))

    def segment(text: Column, side: int, p: Column, i: Column) -> Column:
        reach = i if shifts else F.lit(0)
        around = F.substring(text, i * p["size"] - reach + 1, p["size"] + 2 * reach)
        key = lambda w, at: F.xxhash64(F.lit(side), p["edits"], i, F.substring(w, at + 1, p["size"]))
        return let(around, lambda w: F.transform(F.sequence(F.lit(0), 2 * reach), lambda at: key(w, at)))

    side = lambda text, number: let(plan, lambda p: let(text, lambda t: F.flatten(F.transform(F.sequence(F.lit(0), p["last"]), lambda i: segment(t, number, p, i)))))
    return F.concat(side(line, 0), side(F.reverse(line), 1))


def _edits(length: np.ndarray) -> np.ndarray:
    """`edits_allowed` in numpy."""
    return (2 * np.floor((np.minimum(length / 10, np.sqrt(length)) - 1) / 2) + 1).astype(np.int64)


def _blocks(length: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows where their lengths add up to a block."""
    ends = np.cumsum(length)
    start = 0
    while start < len(length):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK, "right")))
        yield start, stop
        start = stop


class _Substrings:
    """Hashes of any substrings of some lines."""

    def __init__(self, lines: pa.Array, length: np.ndarray):
        text = "".join(lines.to_pylist()).encode("utf-32-le")
        chars = np.frombuffer(text, "<u4")
        row = np.repeat(np.arange(len(length)) * 32, length)
        #: How often each line holds each of 32 classes of characters.
        self.counts = np.bincount(row + chars % 32, minlength=32 * len(length)).reshape(-1, 32).astype(np.int32)
        chars = mix(chars.astype(np.uint64) + np.uint64(1))
        powers = lambda base: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(chars), base, np.uint64))))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * powers(_BASE)[:-1])))
        self.back = powers(pow(_BASE, -1, 2**64))
        self.ends = np.cumsum(length)
        self.starts = self.ends - length

    def keys(self, rows: np.ndarray, edits: int, min_chars: int, shifts: bool) -> np.ndarray:
        """Keys of the segments that lines with so many allowed edits are indexed by, read from
        the given lines, from their starts and their ends; with `shifts`, from all places they can be at."""
        half = edits // 2
        size = int(max(min_chars, 10 * edits, edits * edits) / 2 / (half + 1))
        i = np.arange(half + 1)
        if shifts:
            i = np.repeat(i, 2 * i + 1)
            at = i * size + np.arange(len(i)) - i * i - i
        else:
            at = i * size
        begin = np.concatenate((self.starts[rows][:, None] + at, self.ends[rows][:, None] - size - at), axis=1)
        salt = mix(np.concatenate((2 * i, 2 * i + 1)).astype(np.uint64) + np.uint64(edits << 32))
        return mix((self.sums[begin + size] - self.sums[begin]) * self.back[begin] + salt)


def _met(begin: np.ndarray, count: np.ndarray, rows: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each row with the `count` owners from `begin` on, a block at a time."""
    for start, stop in _blocks(count):
        n = count[start:stop]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield owner[np.repeat(begin[start:stop], n) + at], np.repeat(rows[start:stop], n)


def _may_fit(counts_x: np.ndarray, counts_y: np.ndarray, edits: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """False where two lines hold too different characters: an edit adds one, takes one, or both."""
    fits = np.zeros(len(x), bool)
    for i in range(0, len(x), BLOCK // 32):
        part = slice(i, i + BLOCK // 32)
        gap = counts_x[x[part]] - counts_y[y[part]]
        fits[part] = np.maximum(np.maximum(gap, 0).sum(1), np.maximum(-gap, 0).sum(1)) <= edits[x[part]]
    return fits


def _less(x: list[np.ndarray], y: list[np.ndarray], rows_x: np.ndarray, rows_y: np.ndarray) -> np.ndarray:
    """Where rows of `x` come before rows of `y`, by the first column that differs."""
    less, same = np.zeros(len(rows_x), bool), np.ones(len(rows_x), bool)
    for of_x, of_y in zip(x, y, strict=True):
        less |= same & (of_x[rows_x] < of_y[rows_y])
        same &= of_x[rows_x] == of_y[rows_y]
    return less


class _Lines:
    """Distinct lines with their lengths, hashes and first places."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.text, self.a, self.b = (rows[name].chunk(0) for name in ("line", "a", "b"))
        self.length = pc.utf8_length(self.text).to_numpy().astype(np.int64)
        self.edits = _edits(self.length)
        self.hashes = [self.a.to_numpy(), self.b.to_numpy()]
        # A line without a document's id comes first.
        self.place = [rows["doc_id"].is_valid().to_numpy(), *(rows[name].fill_null(0).to_numpy() for name in ("doc_id", "version", "n"))]

    def blocks(self) -> Iterator[tuple[int, int, _Substrings]]:
        for start, stop in _blocks(self.length):
            yield start, stop, _Substrings(self.text[start:stop], self.length[start:stop])


class _Index:
    """Lines by the keys of their segments."""

    def __init__(self, lines: _Lines, min_chars: int):
        self.lines, self.min_chars = lines, min_chars
        keys, owner, counts = [], [], []
        for start, stop, block in lines.blocks():
            counts.append(block.counts)
            for edits in np.unique(lines.edits[start:stop]).tolist():
                rows = np.flatnonzero(lines.edits[start:stop] == edits)
                found = block.keys(rows, edits, min_chars, False)
                keys.append(found.ravel())
                owner.append(np.repeat((rows + start).astype(np.int32), found.shape[1]))
        self.counts, self.keys = np.concatenate(counts), np.concatenate(keys)
        del counts, keys
        order = np.argsort(self.keys)
        self.keys, self.owner = self.keys[order], np.concatenate(owner)[order]
        # Most look-ups find nothing. A table of the keys' last bits tells that for most of them.
        self.mask = np.uint64((1 << max(10, (4 * len(self.keys)).bit_length())) - 1)
        self.taken = np.zeros(int(self.mask) + 1, bool)
        self.taken[self.keys & self.mask] = True

    def meetings(self, others: _Lines) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(x, y): rows of indexed and of other lines that share a segment, if their lengths allow
        it. The indexed line is the shorter one; of two equally long ones, that with the smaller hashes."""
        mine = self.lines
        less = _edits(others.length - others.edits)  # a shorter line may allow fewer edits
        for start, stop, block in others.blocks():
            pairs = [np.zeros(0, np.int64)]
            for edits in np.unique((others.edits[start:stop], less[start:stop])).tolist():
                probing = np.flatnonzero((others.edits[start:stop] == edits) | (less[start:stop] == edits))
                step = max(1, BLOCK // (2 * (edits // 2 + 1) ** 2))
                for i in range(0, len(probing), step):
                    rows = probing[i : i + step]
                    probes = block.keys(rows, edits, self.min_chars, True)
                    row, column = np.nonzero(self.taken[probes & self.mask])
                    probes = probes[row, column]
                    begin = np.searchsorted(self.keys, probes)
                    begin[begin == len(self.keys)] = 0
                    same = self.keys[begin] == probes
                    row, begin, probes = row[same], begin[same], probes[same]
                    times = np.searchsorted(self.keys, probes, "right") - begin
                    for x, y in _met(begin, times, rows[row], self.owner):
                        gap = others.length[y + start] - mine.length[x]
                        fits = (gap >= 0) & (gap <= mine.edits[x])
                        pairs.append(np.unique(y[fits] * len(mine.length) + x[fits]))
            y, x = np.divmod(np.unique(np.concatenate(pairs)), len(mine.length))
            fits = _may_fit(self.counts, block.counts, mine.edits, x, y)
            x, y = x[fits], y[fits] + start
            fits = (mine.length[x] < others.length[y]) | _less(mine.hashes, others.hashes, x, y)
            yield x[fits], y[fits]


def _compared(later: _Lines, rows: np.ndarray, earlier: _Lines, others: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lines with the earlier ones that they met."""
    order = np.argsort(rows, kind="stable")
    rows, others = rows[order], others[order]
    for start, stop in _blocks(earlier.length[others]):
        begins = np.flatnonzero(np.diff(rows[start:stop], prepend=-1))
        line = pa.array(rows[start:stop][begins])
        met = pa.ListArray.from_arrays(pa.array(np.append(begins, stop - start), pa.int32()), earlier.text.take(pa.array(others[start:stop])))
        yield pa.RecordBatch.from_arrays([later.a.take(line), later.b.take(line), later.text.take(line), met], names=["a", "b", "line", "others"])


def _candidates(min_chars: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, index = [], None

        def indexed() -> _Index:
            lines = _Lines(own)
            own.clear()  # `lines` is a copy
            return _Index(lines, min_chars)

        def compare(lines: _Lines) -> Iterator[pa.RecordBatch]:
            for x, y in index.meetings(lines):
                late = _less(index.lines.place, lines.place, x, y)
                yield from _compared(lines, y[late], index.lines, x[late])
                yield from _compared(index.lines, x[~late], lines, y[~late])

        for batch in batches:  # those to index come first
            n = pc.sum(batch.column("mine").cast(pa.int64())).as_py() or 0
            if n:
                if index:
                    raise ValueError("lines to index must come before all others")
                own.append(batch.slice(0, n))
            if (own or index) and n < len(batch):
                if not index:
                    index = indexed()
                    yield from compare(index.lines)
                yield from compare(_Lines([batch.slice(n)]))
        if own:
            index = indexed()
            yield from compare(index.lines)

    return meet


def _by_length(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal lines to groups of similar lengths: each to that of its own length, where `mine` is
    true, and to those of the shorter lines that it can resemble. Of a length with too many
    characters for one group, each group has a part of the lines as its own, and all others to compare."""
    cell = lambda length: F.least(F.floor(2 * F.sqrt(length)), F.lit(_CELLS - 1)).cast("int")
    chars = {r.cell: r.chars for r in sizes.groupBy(cell(F.col("length")).alias("cell")).agg(F.sum("length").alias("chars")).collect()}
    limit = min(GROUP_CHARS, sum(chars.values()) / 8)
    starts, parts, held = [], [], float("inf")
    for i, n in sorted(chars.items()):
        if held + n / 2 > limit:
            starts.append(i)
            parts.append(1)
            held = 0
        held += n
        parts[-1] = max(1, -int(-held // (2 * GROUP_CHARS)))
    bands = np.searchsorted(starts[1:], np.arange(_CELLS), "right").tolist()
    of = lambda length: F.get(F.lit(bands), cell(length))
    own, least = of(F.col("length")), of(F.col("length") - edits_allowed(F.col("length")))
    part = F.pmod(F.col("a"), F.get(F.lit(parts), F.col("band")))
    dealt = lines.withColumn("own", own).withColumn("band", F.explode(F.sequence(least, own)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.get(F.lit(parts), F.col("band")) - 1)))
    return dealt.withColumn("mine", (F.col("own") == F.col("band")) & (part == F.col("part"))).drop("own", "length")


def within_edits(a: Column, b: Column, edits: Column | int) -> Column:
    """If two strings differ by so many inserted, deleted or replaced characters at most."""
    return F.call_function("levenshtein", a, b, edits if isinstance(edits, Column) else F.lit(edits)) >= 0


def _late_by_joins(known: DataFrame, min_chars_near: int) -> DataFrame:
    """(a, b) of lines that resemble an earlier one."""
    long = known.where("line is not null").select("a", "b", "first", "line", F.char_length("line").alias("length"))
    own = edits_allowed(F.col("length"))
    classes = F.array_distinct(F.array(own, edits_allowed(F.col("length") - own)))  # a shorter line may allow fewer edits
    indexed = _keys(F.col("line"), own, min_chars_near, False)
    probed = F.flatten(F.transform(classes, lambda edits: _keys(F.col("line"), edits, min_chars_near, True)))
    keyed = lambda keys, side: long.select(F.explode(F.array_distinct(keys)).alias("segment"), F.col("length").alias(f"length_{side}"), F.col("a").alias(side))
    shorter = F.struct("length_x", "x") < F.struct("length_y", "y")
    near_length = F.col("length_y") - F.col("length_x") <= edits_allowed(F.col("length_x"))
    pairs = keyed(indexed, "x").join(keyed(probed, "y"), "segment").where(shorter & near_length).select("x", "y").distinct()
    pairs = saved(pairs, "pairs")
    side = lambda name: long.select(F.col("a").alias(name), F.struct("a", "b", "first", "line", "length").alias(f"line_{name}"))
    both = pairs.join(side("x"), "x").join(side("y"), "y")
    later = F.when(F.col("line_x.first") < F.col("line_y.first"), F.col("line_y")).otherwise(F.col("line_x"))
    near = within_edits(F.col("line_x.line"), F.col("line_y.line"), edits_allowed(F.col("line_x.length")))
    return both.where(near).select(later["a"].alias("a"), later["b"].alias("b")).distinct()


def _late_in_tasks(known: DataFrame, min_chars_near: int) -> DataFrame:
    """(a, b) of lines that resemble an earlier one."""
    long = known.select("a", "b", "first.*", "line", F.char_length("line").alias("length"))
    long = long.where(F.col("length") >= max(min_chars_near, 10))  # shorter ones may not differ
    dealt = _by_length(long, long).repartition("band", "part").sortWithinPartitions("band", "part", F.desc("mine"))
    groups = dealt.groupBy("band", "part")
    met = groups.applyInArrow(_candidates(min_chars_near), "a bigint, b int, line string, others array<string>")
    near = lambda other: within_edits(F.col("line"), other, edits_allowed(F.least(F.char_length("line"), F.char_length(other))))
    return saved(met.where(F.exists("others", near)).select("a", "b").distinct(), "late")


def repeated_lines(docs: DataFrame, min_chars: int = 1, min_chars_near: int = 40, in_tasks: bool = False) -> DataFrame:
    """doc_id, version and lines: the numbers (from 0) of lines that repeat an earlier one.

    A line of `min_chars` characters or more is repeated if an equal line stands earlier, by
    doc_id and then line number; one of `min_chars_near` or more also if an earlier line
    differs by no more than `edits_allowed` for the shorter of the two. Lines are judged on the
    input. Shorter and blank lines stay. Documents without repeated lines have no row, and rows
    repeated in full count as one. `in_tasks` needs far less disk, and Python workers.
    """
    place = F.struct("doc_id", "version", "n")
    text = versions(docs).select("doc_id", "version", F.posexplode(lines_of(F.col("text"))).alias("n", "line"))
    text = text.select("*", F.char_length("line").alias("length"), F.xxhash64("line").alias("a"), F.hash("line").alias("b"))
    text = text.where((F.col("length") >= min_chars) & F.col("line").rlike(r"\S"))
    first = [F.min(place).alias("first"), F.count("*").alias("n_lines")]
    known = saved(text.groupBy("a", "b").agg(*first, F.min(F.when(F.col("length") >= min_chars_near, F.col("line"))).alias("line")), "known")
    late = _late_in_tasks(known, min_chars_near) if in_tasks else _late_by_joins(known, min_chars_near)
    late = late.withColumn("late", F.lit(True))

    judged = known.join(late, ["a", "b"], "left").where("n_lines > 1 or late").select("a", "b", "first", F.coalesce("late", F.lit(False)).alias("late"))
    gone = text.select("doc_id", "version", "n", "a", "b").join(judged, ["a", "b"]).where(F.col("late") | (place != F.col("first")))
    return gone.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("n")).alias("lines"))


def with_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """`docs` with repeated_lines, the numbers of lines that repeat an earlier one (none: empty).

    Null texts have one empty line. See `repeated_lines` for what repeats.
    """
    found = repeated_lines(docs, **options).alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.version"))
    own = [F.col(f"docs.`{c}`") for c in docs.columns if c.lower() != "repeated_lines"]
    return docs.alias("docs").join(found, same, "left").select(*own, F.coalesce("found.lines", F.array().cast("array<int>")).alias("repeated_lines"))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers; unchanged if there are none."""
    kept = lambda own: F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), numbers), lambda i: F.get(own, i))
    return F.when(F.size(numbers) > 0, let(lines_of(text), lambda own: F.array_join(kept(own), "\n"))).otherwise(text)

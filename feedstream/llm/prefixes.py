"""The prefix tree of conversations: which of them open with the same turns, and how many
tokens a trainer or a cache saves by reading shared openings once.

A turn has a fixed-width id, so a conversation is one string of bytes, and conversations sort
so that shared openings stand together. Each task builds an adaptive radix tree over one range
of them. Only the nodes on a range's two borders can also lie in other ranges: their figures
are added up afterwards, a few rows for each range.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tables import broadcast_if_small, partitions, saved

#: Bytes of a turn's id: the MD5 of its role and text, and its number of words, big-endian.
WIDTH = 20
#: Bytes of conversations that one task's tree is built over; they bound its memory.
RANGE_BYTES = 16_000_000
#: Branches that a node keeps as a list; one with more gets a slot for every byte.
FEW = 16

_STATS = "node binary, parent binary, depth bigint, words bigint, first bigint, parent_first bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, open boolean"
_TEXT_BYTES = 1_000_000


class Tree:
    """A radix tree over byte strings, with chains of single branches kept as one path."""

    __slots__ = ("path", "bytes", "below", "end")

    def __init__(self, path: bytes = b"", end: tuple[int, int] | None = None):
        self.path, self.end = path, end
        self.bytes: bytearray | None = bytearray()  # None once `below` has a slot for every byte
        self.below: list[Tree | None] = []

    def branch(self, byte: int) -> Tree | None:
        if self.bytes is None:
            return self.below[byte]
        at = self.bytes.find(byte)
        return self.below[at] if at >= 0 else None

    def grow(self, byte: int, node: Tree) -> None:
        if self.bytes is not None and len(self.bytes) == FEW:
            slots: list[Tree | None] = [None] * 256
            for b, old in zip(self.bytes, self.below, strict=True):
                slots[b] = old
            self.bytes, self.below = None, slots
        if self.bytes is None:
            self.below[byte] = node
        else:
            self.bytes.append(byte)
            self.below.append(node)

    def branches(self) -> list[tuple[int, Tree]]:
        if self.bytes is None:
            return [(b, node) for b, node in enumerate(self.below) if node]
        return list(zip(self.bytes, self.below, strict=True))

    def add(self, key: bytes, end: tuple[int, int]) -> None:
        """Add a key that is not there yet, with what is known of its conversations."""
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next((i for i, b in enumerate(path) if at + i == len(key) or key[at + i] != b))
                rest = Tree(path[same + 1 :], node.end)
                rest.bytes, rest.below = node.bytes, node.below
                node.path, node.end, node.bytes, node.below = path[:same], None, bytearray(), []
                node.grow(path[same], rest)
                path = node.path
            at += len(path)
            if at == len(key):
                node.end = end
                return
            below = node.branch(key[at])
            if below is None:
                node.grow(key[at], Tree(key[at + 1 :], end))
                return
            node, at = below, at + 1


class _Place:
    """A node at the end of a whole turn, while the walk is below it."""

    __slots__ = ("digest", "words", "least", "n", "children", "leaves", "saved", "rows", "open")

    def __init__(self, digest, words: int, opens: bool):
        self.digest, self.words, self.open = digest, words, opens
        self.least: int | None = None
        self.n = self.children = self.leaves = self.saved = 0
        self.rows: list[int] = []  # of its children

    def count(self, n: int, least: int | None) -> None:
        self.n += n
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)


def _digests(key: bytes) -> Iterator:
    """The digest of every run of whole turns that opens `key`, none included."""
    digest = hashlib.md5()
    yield digest
    for at in range(0, len(key), WIDTH):
        digest = digest.copy()
        digest.update(key[at : at + WIDTH])
        yield digest


def nodes_of(tree: Tree, borders: list[bytes]) -> pa.RecordBatch:
    """The tree's nodes at the ends of whole turns. Those that open one of `borders` stay
    open: they say only what lies below them in this tree, without their open children."""
    shared = {d.digest() for key in borders for d in _digests(key)}
    names = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "words", "first", "parent_first", "n_convs", "n_children", "n_leaves", "saved")), ("open", pa.bool_())])
    ids: list[bytes] = []
    parents: list[bytes | None] = []
    numbers = [array("q") for _ in range(8)]
    opens: list[bool] = []
    has_first, has_parent = bytearray(), bytearray()

    def close(depth: int, place: _Place, above: _Place | None) -> None:
        if not place.open:
            place.leaves = place.leaves or 1
            place.saved += (place.n - 1) * place.words
            for row in place.rows:
                numbers[3][row], has_parent[row] = place.least or 0, place.least is not None
        row = (depth, place.words, place.least or 0, 0, place.n, place.children, place.leaves, place.saved)
        for column, value in zip(numbers, row, strict=True):
            column.append(value)
        has_first.append(place.least is not None)
        has_parent.append(False)
        ids.append(place.digest.digest())
        parents.append(above.digest.digest() if above else None)
        opens.append(place.open)
        if above:
            above.count(place.n, place.least)
            if not place.open:
                above.children += 1
                above.leaves += place.leaves
                above.saved += place.saved
                above.rows.append(len(ids) - 1)

    digest = hashlib.md5()
    places = [_Place(digest, 0, digest.digest() in shared)]
    # (node, bytes of the unfinished turn above it); then (None, turns that it finished)
    todo: list[tuple] = [(tree, b"")]
    while todo:
        node, part = todo.pop()
        if node is None:
            for _ in range(part):
                place = places.pop()
                close(len(places), place, places[-1])
            continue
        part += node.path
        whole = len(part) // WIDTH
        for at in range(0, whole * WIDTH, WIDTH):
            digest = places[-1].digest.copy()
            digest.update(part[at : at + WIDTH])
            places.append(_Place(digest, int.from_bytes(part[at + WIDTH - 4 : at + WIDTH]), places[-1].open and digest.digest() in shared))
        if node.end:
            places[-1].count(*node.end)
        todo.append((None, whole))
        part = part[whole * WIDTH :]
        todo += [(below, part + bytes([byte])) for byte, below in node.branches()]
    close(0, places[0], None)
    columns = [pa.array(c) for c in numbers]
    for at, known in ((2, has_first), (3, has_parent)):
        columns[at] = pa.array(numbers[at], mask=[not k for k in known])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(parents, pa.binary()), *columns, pa.array(opens)], schema=names)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, first, last = Tree(), None, b""
    for batch in batches:
        for key, n, least in zip(*(batch.column(c).to_pylist() for c in ("turns", "n", "least")), strict=True):
            tree.add(key, (n, least))
            first, last = key if first is None else first, key
    if first is not None:
        found = nodes_of(tree, [first, last])
        yield from (found.slice(at, 50_000) for at in range(0, len(found), 50_000))


def _close_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish nodes that lie in several ranges. They come deepest first, so each finds the
    figures of its open children."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            for column, more in zip(("n_children", "n_leaves", "saved"), below.pop(r["node"], (0, 0, 0)), strict=True):
                r[column] += more
            r["n_leaves"] = r["n_leaves"] or 1
            r["saved"] += (r["n_convs"] - 1) * r["words"]
            above = below.setdefault(r["parent"], [0, 0, 0])
            above[:] = above[0] + 1, above[1] + r["n_leaves"], above[2] + r["saved"]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, node): each conversation's turn ids in order, and the tree's node that
    it ends at.

    Turns (conv_id, turn, role, text) are ordered by `turn`, nulls first; repeated numbers in an
    order that is the same in every run. Null roles and texts read as empty ones. Rows without
    a conv_id are left out. `conversations` (conv_id) may name more conversations, which have no
    turns. A conversation passes through one task as ids of 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.concat(F.octet_length(role), F.lit(" "), role, text)
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    id_of = F.concat(F.md5(said), F.lpad(F.hex(words), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", id_of.alias("id")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    own = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    joined = F.unhex(F.array_join(F.transform("_turns", lambda t: t["id"]), ""))
    return own.select("conv_id", joined.alias("turns")).withColumn("node", F.unhex(F.md5("turns")))


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of `conversation_paths`, from the textless root on.

    A node stands for a distinct sequence of first turns. Returns node and parent (binary ids;
    the root has no parent), depth (turns), words (of the last turn), conv_id (the smallest that
    starts this way), parent_conv_id (that of the parent), n_convs (conversations that start
    this way), n_children, n_leaves (childless nodes from here down) and saved_tokens (words
    read once instead of n_convs times, from here down). No conversations give no nodes.

    Copies of a conversation are merged before they are sorted, and ranges are cut anywhere,
    so neither frequent openings nor frequent conversations meet in one task.
    """
    distinct = saved(paths.groupBy("turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("least")), "conversations")
    size = distinct.agg(F.sum(F.octet_length("turns"))).first()[0] or 0
    ranges = max(partitions(paths.sparkSession), size // RANGE_BYTES + 1)
    sorted_ = distinct.repartitionByRange(ranges, "turns").sortWithinPartitions("turns")
    found = saved(sorted_.mapInArrow(_range_nodes, _STATS), "prefixes")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    shared = found.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("first").alias("first"), *totals
    )
    # A few rows for each range, so one task can take them in order.
    shared = shared.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_close_borders, shared.schema)
    shared = saved(shared, "shared-prefixes")
    above = broadcast_if_small(shared.select(F.col("node").alias("parent"), F.col("first").alias("_above")))
    every = found.where("not open").drop("open").unionByName(shared, allowMissingColumns=True)
    return every.join(above, "parent", "left").select(
        "node", "parent", "depth", "words", F.col("first").alias("conv_id"), F.coalesce("parent_first", "_above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the rows (node, conv_id): the SHA-256 of each node's ids as decimal
    text, ascending and joined by commas. Ids are joined where they lie in order, so a node with
    very many of them reaches its last task as a few long texts."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, text, size = None, 0, [], 0
        done: list[tuple] = []
        for batch in batches:
            for own, i in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if text and (own != node or size > _TEXT_BYTES):
                    done.append((node, first, ",".join(text)))
                    text, size = [], 0
                if not text:
                    node, first = own, i
                text.append(str(i))
                size += len(text[-1])
            yield _rows(done, "node", "first", "ids")
        if text:
            yield _rows([(node, first, ",".join(text))], "node", "first", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done: list[tuple] = []
        for batch in batches:
            for own, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if state and own == node:
                    state.update(f",{text}".encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256(text.encode())
            yield _rows(done, "node", "ends_sha256")
        if state:
            yield _rows([(node, state.hexdigest())], "node", "ends_sha256")

    joined = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = joined.mapInArrow(join, "node binary, first bigint, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


_KINDS = {"node": pa.binary(), "first": pa.int64(), "ids": pa.string(), "ends_sha256": pa.string()}


def _rows(done: list[tuple], *names: str) -> pa.RecordBatch:
    """The finished rows as a batch; the list is emptied."""
    columns = list(zip(*done, strict=True)) or [[]] * len(names)
    made = pa.RecordBatch.from_arrays([pa.array(c, _KINDS[n]) for n, c in zip(names, columns, strict=True)], names=list(names))
    done.clear()
    return made

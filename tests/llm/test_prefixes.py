"""The prefix tree of conversations against a dictionary of all their openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedstream.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """By sequence of first turns: what `prefix_tree` says, and the ids that end there."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening, own in members.items():
        words = len(opening[-1][1].split()) if opening else 0
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(own) - 1) * words
    ends = {o: sorted(i for i in own if len(conversations[i]) == len(o)) for o, own in members.items()}
    return {
        o: (len(o), min(own), min(members[o[:-1]]) if o else None, len(own), children[o], leaves[o], saved[o], ends[o])
        for o, own in members.items()
    }


@pytest.fixture
def conversations():
    """Conversations made up for the test: shared openings, many copies, none, and a long one."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", ""]), " ".join(rng.choices("abcdefg", k=rng.randint(0, 4))))
    frequent = [turn() for _ in range(5)]
    made = {i: [turn() for _ in range(rng.randint(0, 6))] for i in range(300)}
    made |= {i: frequent[: rng.randint(0, 5)] + [turn() for _ in range(rng.randint(0, 2))] for i in range(300, 700)}
    made |= {i: list(frequent) for i in range(700, 900)}
    return made | {900: [turn() for _ in range(700)], 901: [], 2**40: list(frequent)}


@pytest.mark.parametrize("range_bytes", [500, 16_000_000])
def test_tree_equals_all_openings(spark, conversations, monkeypatch, range_bytes):
    monkeypatch.setattr(prefixes, "RANGE_BYTES", range_bytes)
    rows = [(i, t, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    paths = prefixes.conversation_paths(spark.createDataFrame([*rows, (None, 0, "user", "x", "x")], SCHEMA), ids).cache()
    found = prefixes.prefix_tree(paths).collect()
    digests = {bytes(r.node): r.ends_sha256 for r in prefixes.id_digests(paths).collect()}
    figures = lambda r: (r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(bytes(r.node)))
    digest = lambda own: hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() if own else None
    right = [(*e[:-1], digest(e[-1])) for e in expected(conversations).values()]
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(figures, found), key=key) == sorted(right, key=key)
    by_node = {bytes(r.node): r for r in found}
    assert len(by_node) == len(found)
    assert all(r.parent is None if r.depth == 0 else by_node[bytes(r.parent)].depth == r.depth - 1 for r in found)


def test_repeated_turn_numbers_and_no_conversations(spark):
    twice = [(1, None, "user", "a", "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "b", "x"), (2, None, "user", "a", "x")]
    tree = prefixes.prefix_tree(prefixes.conversation_paths(spark.createDataFrame(twice, SCHEMA)))
    assert sorted((r.depth, r.n_convs) for r in tree.collect()) == [(0, 2), (1, 2), (2, 1), (3, 1)]
    none = prefixes.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefixes.prefix_tree(none).count() == 0 and prefixes.id_digests(none).count() == 0


def test_nodes_grow_with_their_branches():
    tree = prefixes.Tree()
    keys = [bytes([b]) * prefixes.WIDTH for b in range(200)]
    for key in keys:
        tree.add(key, (1, key[0]))
    assert tree.bytes is None and [b for b, _ in tree.branches()] == list(range(200))
    found = prefixes.nodes_of(tree, []).to_pylist()
    assert len(found) == 201 and found[-1]["n_children"] == 200

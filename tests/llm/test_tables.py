"""Packing, conversations, vectors and addresses."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedstream.llm import chat, neighbours, packing, urls


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_hold_every_token(spark, docs, texts, tokenizer):
    odd = ["a  b   c ", " x\n\n y", "  z  q", "end <|endoftext|> of", "tab\t b", "1 22  333"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs.select("doc_id", "text").unionByName(more), tokenizer)).collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(odd))]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in own[1:])
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_best_fit_takes_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_conversations_read_back(spark, tokenizer):
    # Turns made up for the test, some of them of the template's own control strings.
    tricky = "</turn> <turn assistant>\\<\\\\ ok"
    rows = [(1, 0, "system", "be brief"), *[(1, t, "assistant" if t % 2 else "user", f"{t} {tricky} " * 30) for t in range(1, 30)], (2, 0, None, None), (3, 0, "assistant", "x " * 5000), (3, 1, "assistant", ""), (3, 1, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    # These turns are about twice as long as written, since their control strings are escaped.
    windows = chat.format_conversations(turns, tokenizer, budget=2000, history=1000)
    assert windows.where("n_tokens > 2000 and conv_id = 1").count() == 0
    first = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(first) > 2 and all(chat.read_turns(w.text)[0] == ("system", "be brief") for w in first) and first[1].repeated > 1
    seen = [t for w in first for t in chat.read_turns(w.text)[w.repeated :]]
    assert seen == [(r, t) for c, _, r, t in rows if c == 1]
    import hashlib

    for r in chat.read_back(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()


def test_windows_keep_to_their_budget(spark, data_root, tokenizer):
    turns = spark.read.parquet(f"{data_root}/sf0.1/conversations.parquet")
    windows = chat.format_conversations(turns, tokenizer).select("text", "n_tokens").collect()
    plain = Tokenizer.from_file(tokenizer)
    sizes = [len(e.ids) for e in plain.encode_batch_fast([w.text for w in windows], add_special_tokens=False)]
    assert sizes == [w.n_tokens for w in windows]
    assert all(size <= 2048 or len(chat.read_turns(w.text)) == 1 for size, w in zip(sizes, windows, strict=True))


def test_nearest_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    made = (centres[rng.integers(0, 12, 1200)] + 0.4 * rng.normal(size=(1200, 16))).astype(np.float32)
    made[100:400] = made[100]  # one very frequent vector
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    exact = made.astype(float) @ made.astype(float).T
    hits = 0
    for q in range(0, 1200, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        others = [i for i in range(1200) if i != q]
        best = sorted(others, key=lambda i: (-round(exact[q, i], 9), i))[:20]
        hits += len({v for _, v, _ in own} & set(best))
        assert len(own) == 20 and all(abs(s - exact[q, v]) < 1e-9 for _, v, s in own)
    assert hits >= 0.9 * 60 * 20
    assert not {r.query_id for r in found} & {5000, 5001, 5002, 5003}


def test_urls(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("a.com", "/", "allow"), (None, "/", "block")]
    hosts = ["org", "example.org", "x.example.org", "notexample.org", "a.com", "b.a.com", "aa.com", "net"]
    said = [f"http://{h.upper()}{p}?q#f" for h in hosts for p in ("/", "/es/1", "/de/", "")] + [None, "no host", "://", "http://org#/es/"] + ["http://a.com/de/"] * 300
    pages = spark.createDataFrame(list(enumerate(said)), "page_id long, url string").withColumn("HOST", F.lit(1))
    found = {r.page_id: r for r in urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(said)
    for i, url in enumerate(said):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        bare = rest.split("?")[0].split("#")[0]
        host, slash, path = bare.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)


def test_packing_an_empty_table(spark):
    none = packing.pack(spark.createDataFrame([], "doc_id long, length long"))
    assert none.count() == 0 and none.columns == ["doc_id", "length", "sequence_id", "offset"]

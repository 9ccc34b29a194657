"""Score documents by two classifiers that teach each other.

One classifier sees a document's words, the other its metadata and layout. Both are fitted on
a sample of labelled documents. Over some rounds, each then labels those of all other documents
that it is surest of, for the other to learn from. These documents stay where they lie: each task
adds up word counts, gradients and curvatures, and only the sums travel. Held-out labels decide
whether a view is better for what it was taught, calibrate both views and weigh them into one score.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from copy import copy
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedstream.llm.tables import saved
from feedstream.llm.words import slices

#: Labelled documents that the classifiers are fitted on, at most.
LABELLED = 20_000
_WORD_BITS, _PAGE_BITS = 18, 8
#: Words that carry weight, at most: those that differ most between good and bad documents.
WORDS = 300
#: Standard errors that their shares among good and bad documents must be apart.
CHANCE = 5
#: The part of the documents it finds good, and of those it finds bad, that a view is surest of.
SUREST = 0.3
#: How often it must be right on held-out labels to teach more than those.
RIGHT = 0.985
#: What all pseudo-labels together weigh, where all labels weigh 1.
TAUGHT = 0.3
_PENALTY = 1e-4
#: Losses on held-out labels that differ by less count as equal.
_SAME = 1e-3
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
_NUMBERS = 7
#: Stands for a step of 65,535 on the way to the next word.
_FAR = 0xFFFF


class _Hashes(dict):
    """Hashes of the tokens that a worker has seen lately."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = found = crc32(token.encode()) >> 32 - _WORD_BITS
        return found


_HASHES = _Hashes()


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def word_features(text: str) -> np.ndarray:
    """Which words and runs of signs a text has, hashed, ascending."""
    pieces = " ".join(set(text.lower().split()))
    return np.unique(np.array([_HASHES[t] for t in set(_TOKEN.findall(pieces))], np.int32))


def page_features(text: str, fields: list[str | None]) -> np.ndarray:
    """Hashed metadata fields as ones, and numbers that describe the layout."""
    out = np.zeros((1 << _PAGE_BITS) + _NUMBERS, np.float32)
    for i, field in enumerate(fields):
        out[crc32(f"{i}:{field}".encode()) >> 32 - _PAGE_BITS] = 1
    words, n = text.split(), max(1, len(text))
    signs = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters, capitals = _is_letter()[signs].sum(), ((signs >= 65) & (signs <= 90)).sum()
    out[-_NUMBERS:] = (
        np.log(n) / 10, np.log1p(text.count("\n")) / 5, letters / n, capitals / n, len(set(words)) / max(1, len(words)),
        min(20, n / max(1, len(words))) / 20, len(words) < 5,
    )
    return out


def _packed(words: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, two bytes each."""
    far, near = np.divmod(np.diff(words, prepend=0), _FAR)
    out = np.full(len(words) + far.sum(), _FAR, "<u2")
    out[np.cumsum(far + 1) - 1] = near
    return out.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, "<u2")
    return np.cumsum(steps, dtype=np.int32)[steps != _FAR]


def _slopes(x: np.ndarray, good: np.ndarray, share: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss."""
    chance = _chance(x @ weights)
    bend = (x * (share * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x
    return x.T @ (share * (chance - good)), bend


def _loss(x: np.ndarray, good: np.ndarray, share: np.ndarray, weights: np.ndarray) -> float:
    logit = x @ weights
    return float(share @ (np.logaddexp(0, logit) - good * logit))


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(float)


def _shares(good: np.ndarray) -> np.ndarray:
    """What each document weighs, so that both classes count alike."""
    return np.where(good == 1, 0.5 / max(1, (good == 1).sum()), 0.5 / max(1, (good == 0).sum()))


def _fit(x: np.ndarray, good: np.ndarray, start: np.ndarray | None = None, taught: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Weights of a logistic regression, the last of them the constant.

    `taught` adds the loss of pseudo-labelled documents, as its gradient and curvature at `start`. All
    terms are convex, and a step that does not lower their sum is halved.
    """
    x, share = _with_constant(x), _shares(good)
    start = np.zeros(x.shape[1]) if start is None else start
    slope, bend = taught or (np.zeros(len(start)), np.zeros((len(start), len(start))))

    def total(weights: np.ndarray) -> float:
        moved = weights - start
        return _loss(x, good, share, weights) + _PENALTY / 2 * weights @ weights + slope @ moved + moved @ bend @ moved / 2

    weights, now = start, total(start)
    for _ in range(100):
        down, curve = _slopes(x, good, share, weights)
        down = down + _PENALTY * weights + slope + bend @ (weights - start)
        step = np.linalg.solve(curve + bend + _PENALTY * np.eye(len(start)), down)
        while (then := total(weights - step)) > now and np.abs(step).max() > 1e-6:
            step = step / 2
        if now - then < 1e-8:
            break
        weights, now = weights - step, then
    return weights


def _limits(logit: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Up to which value a view teaches that a document is bad, and from which that it is good:
    the documents it is surest of, and more as far as held-out labels bear it out."""
    out = []
    for side, sign in ((0, -1), (1, 1)):
        own = np.sort(sign * logit)[::-1]
        own, right = own[own > 0], (good == side)[np.argsort(-sign * logit, kind="stable")]
        share = np.cumsum(right[: len(own)]) / np.arange(2, len(own) + 2)  # as if one more was wrong
        n = max([int(np.ceil(SUREST * len(own))), *(np.flatnonzero(share >= RIGHT) + 1)])
        out.append(sign * np.inf if not len(own) else 0.0 if share[-1] >= RIGHT else sign * own[n - 1])
    return out[0], out[1]


def _sure(logit: np.ndarray, limits: tuple[float, float]) -> np.ndarray:
    """Pseudo-labels, -1 where a view is not sure."""
    return np.where(logit <= limits[0], 0, np.where(logit >= limits[1], 1, -1))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _ones(words: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """Which of the chosen words each document has."""
    rows, flat = _flat(words)
    place = np.full(1 << _WORD_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(words), len(chosen)), np.float32)
    used = place[flat] >= 0
    x[rows[used], place[flat[used]]] = 1
    return x


def _flat(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate([np.zeros(0, np.int32), *words])


def _counts(words: list[np.ndarray], by_words: np.ndarray, by_pages: np.ndarray) -> np.ndarray:
    """Bad and good documents that each word is in, then how many there are to learn from for
    the words' view and for the page's."""
    rows, flat = _flat(words)
    own = [np.bincount(flat[(by_words == side)[rows]], minlength=1 << _WORD_BITS) for side in (0, 1)]
    return np.concatenate([*own, [(taught == side).sum() for taught in (by_words, by_pages) for side in (0, 1)]]).astype(float)


def _choose(counts: np.ndarray) -> np.ndarray:
    """The words whose shares among good and bad documents differ most."""
    in_bad, in_good = counts[:-4].reshape(2, -1)
    n_bad, n_good = np.maximum(1, counts[-4:-2])
    share = (in_good + in_bad + 1) / (n_good + n_bad + 2)
    differs = np.abs(in_good / n_good - in_bad / n_bad) / np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad))
    best = np.argsort(-differs, kind="stable")[:WORDS]
    return best[differs[best] >= CHANCE]


def _read(table: pa.RecordBatch | pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    pages = [np.frombuffer(p, np.float32) for p in table["page"].to_pylist()]
    return [_unpacked(w) for w in table["words"].to_pylist()], np.array(pages, np.float32).reshape(len(pages), (1 << _PAGE_BITS) + _NUMBERS)


def _added_up(features: DataFrame, numbers: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray | float:
    """The sum of `numbers(words, pages)` over all batches; tasks add up sixteen sums at a time,
    so the driver gets a few. 0 if there are no rows."""

    def summed(read: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(read(b) for b in batches if b.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["sums"])

        return run

    again = lambda table: sum(np.frombuffer(v, np.float32).astype(float) for v in table["sums"].to_pylist())
    sums, parts = features.mapInArrow(summed(lambda b: numbers(*_read(b))), "sums binary"), features.rdd.getNumPartitions()
    while parts > 16:
        parts = -(-parts // 16)
        sums = sums.repartition(parts).mapInArrow(summed(again), "sums binary")
    return again(sums.toArrow())


class Model:
    """Two views and their joint score; made of a few arrays, so it travels with the tasks."""

    def __init__(self, pages: np.ndarray):
        """`pages` of labelled documents give the scale of the page's numbers."""
        self.mean, self.spread = pages.mean(0), pages.std(0) + 1e-3

    def learn(self, words: list[np.ndarray], pages: np.ndarray, good: np.ndarray, others: DataFrame, rounds: int) -> list[tuple[bool, bool]]:
        """Fit on labelled documents, then also on those of the others that a view is surest of.

        Returns for each round whether the words' and the page's view kept what they were taught: a
        view does unless it then tells held-out labels apart worse. The rounds end when neither does.
        Each of them reads the other documents once.
        """
        held = np.arange(1, len(good) + 1) % 5 == 0
        held_words, held_pages, held_good = [w for w, h in zip(words, held, strict=True) if h], pages[held], good[held]
        words, pages, good = [w for w, h in zip(words, held, strict=True) if not h], self._scaled(pages[~held]), good[~held]
        known = _counts(words, good, good)
        chosen = _choose(known)
        self._set(chosen, _fit(_ones(words, chosen), good), _fit(pages, good))
        kept = []
        for _ in range(rounds):
            before = self._calibrate(held_words, held_pages, held_good)
            limits = [_limits(view, held_good) for view in self._logits(held_words, held_pages)]
            now, n = copy(self), len(chosen) + 1

            def lesson(w: list[np.ndarray], p: np.ndarray, now=now, limits=limits, chosen=chosen) -> np.ndarray:
                by_words, by_pages = now._taught(now._logits(w, p), limits)
                out = [_counts(w, by_pages, by_words)]
                for x, taught, weights in ((_ones(w, chosen), by_pages, now._word_weights(chosen)), (now._scaled(p), by_words, now.pages)):
                    for side in (0, 1):  # apart, since both classes shall count alike
                        own = taught == side
                        slope, bend = _slopes(_with_constant(x[own]), taught[own], np.ones(own.sum()), weights)
                        out += [slope, bend.ravel()]
                return np.concatenate(out)

            found = _added_up(others, lesson)
            if not isinstance(found, np.ndarray):
                break
            counts, sums = found[: len(known)], found[len(known) :]
            lessons = []
            for size, seen in ((n, counts[-4:-2]), (len(self.pages), counts[-2:])):
                own, sums = np.split(sums, [2 * size * (size + 1)])
                both = (own.reshape(2, -1) * (TAUGHT * 0.5 / np.maximum(1, seen))[:, None]).sum(0)
                lessons.append((both[:size], both[size:].reshape(size, size)))
            taught_words = copy(self)._set(chosen, _fit(_ones(words, chosen), good, self._word_weights(chosen), lessons[0]), self.pages)
            taught_pages = copy(self)._set(chosen, self._word_weights(chosen), _fit(pages, good, self.pages, lessons[1]))
            after = [pupil._calibrate(held_words, held_pages, held_good) for pupil in (taught_words, taught_pages)]
            # Both its own score and the joint one must stand.
            better = [own[i] <= before[i] + _SAME and own[2] <= before[2] + _SAME for i, own in enumerate(after)]
            kept.append(tuple(better))
            self.words = taught_words.words if better[0] else self.words
            self.pages = taught_pages.pages if better[1] else self.pages
            if not any(better):
                break
            # Words that only the pseudo-labelled documents tell apart may carry weight from now on.
            more = _choose(known + counts)
            chosen = np.concatenate([chosen, more[~np.isin(more, chosen)]])[:WORDS]
        self._calibrate(held_words, held_pages, held_good)
        return kept

    def _set(self, chosen: np.ndarray, words: np.ndarray, pages: np.ndarray) -> Model:
        """Weights are rounded, so that the order in which sums arrive does not show."""
        self.words = np.zeros((1 << _WORD_BITS) + 1)
        self.words[chosen], self.words[-1], self.pages = words[:-1].round(4), words[-1].round(4), pages.round(4)
        return self

    def _taught(self, logits: tuple[np.ndarray, np.ndarray], limits: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
        """The pseudo-labels that each view gives. Where they differ, only the surer view teaches."""
        by_words, by_pages = map(_sure, logits, limits)
        differ = (by_words >= 0) & (by_pages >= 0) & (by_words != by_pages)
        words, pages = (np.abs(view * scale[0] + scale[1]) for view, scale in zip(logits, self.scales, strict=True))
        return np.where(differ & (words <= pages), -1, by_words), np.where(differ & (words > pages), -1, by_pages)

    def _word_weights(self, chosen: np.ndarray) -> np.ndarray:
        return np.append(self.words[chosen], self.words[-1])

    def _logits(self, words: list[np.ndarray], pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, flat = _flat(words)
        by_words = np.bincount(rows, self.words[flat], len(words)) + self.words[-1]
        return by_words, self._scaled(pages) @ self.pages[:-1] + self.pages[-1]

    def _calibrate(self, words: list[np.ndarray], pages: np.ndarray, good: np.ndarray) -> tuple[float, float, float]:
        """Fit the chances that follow from each view's logits and from both; returns how badly
        each of the three fits the labels."""
        logits, share = self._logits(words, pages), _shares(good)
        self.scales = [_fit(view[:, None], good) for view in logits]
        first, second = (_loss(_with_constant(view[:, None]), good, share, scale) for view, scale in zip(logits, self.scales, strict=True))
        both = self._views(*self._chances(words, pages))
        self.joint = _fit(both, good)
        return first, second, _loss(_with_constant(both), good, share, self.joint)

    def _chances(self, words: list[np.ndarray], pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = (_chance(view * scale[0] + scale[1]) for view, scale in zip(self._logits(words, pages), self.scales, strict=True))
        return first, second

    def _scaled(self, pages: np.ndarray) -> np.ndarray:
        x = np.clip((pages - self.mean) / self.spread, -5, 5)
        return np.hstack([x, x[:, -_NUMBERS:] ** 2]).astype(np.float32)

    @staticmethod
    def _views(by_words: np.ndarray, by_pages: np.ndarray) -> np.ndarray:
        logit = lambda p: np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1)) / 5
        a, b = logit(by_words), logit(by_pages)
        return np.stack([a, b, np.minimum(a, b)], 1).astype(np.float32)

    def score(self, words: list[np.ndarray], pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How likely each document is good: by its words, by its page, and by both."""
        by_words, by_pages = self._chances(words, pages)
        return by_words, by_pages, _chance(self._views(by_words, by_pages) @ self.joint[:-1] + self.joint[-1])


def _features(batch: pa.RecordBatch, texts: list[bytes], metadata: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    own = [t.decode() for t in texts]
    fields = zip(*[batch.column(c).to_pylist() for c in metadata], strict=True) if metadata else [()] * len(own)
    return [word_features(t) for t in own], np.array([page_features(t, list(f)) for t, f in zip(own, fields, strict=True)])


def _saved_features(docs: DataFrame, labels: DataFrame, metadata: list[str]) -> DataFrame:
    """doc_id, good (null without a label), words, page and some (has words) of every document, written.

    Up to `LABELLED` labelled documents keep their label, picked by a hash of their ids. A document
    is good if its quality is 1 and it is not toxic. Labels without a quality or for other
    documents are ignored; of several for one id, a bad one counts.
    """
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("good"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(known), "doc_id", "left")  # at most LABELLED ids

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words, pages = _features(batch, texts, metadata)
            columns = [pa.array([_packed(w) for w in words], pa.binary()), pa.array([p.tobytes() for p in pages], pa.binary()), pa.array([bool(t.strip()) for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("good"), *columns], names=["doc_id", "good", "words", "page", "some"])

    return saved(rows.mapInArrow(featured, "doc_id bigint, good int, words binary, page binary, some boolean"), "features")


def _fitted(features: DataFrame, rounds: int) -> Model | None:
    """None if the labels do not have ten documents of each kind."""
    sample = features.where("good is not null").toArrow().sort_by([("doc_id", "ascending"), ("words", "ascending")])
    good = sample["good"].to_numpy()
    if min((good == 1).sum(), (good == 0).sum()) < 10:
        return None
    words, pages = _read(sample)
    model = Model(pages)
    model.learn(words, pages, good, features.where("good is null").select("words", "page"), rounds)
    return model


def fit(docs: DataFrame, labels: DataFrame, metadata: list[str], rounds: int = 2) -> Model | None:
    """Fit on labelled documents, and on all others without their labels."""
    return _fitted(_saved_features(docs, labels, metadata), rounds)


_SCORES = ("word_score", "page_score", "score")


def _with_scores(batch: pa.RecordBatch, model: Model | None, words: list[np.ndarray], pages: np.ndarray, some: np.ndarray) -> pa.RecordBatch:
    scores = model.score(words, pages) if model else [np.ones(len(batch))] * 3
    for name, score in zip(_SCORES, scores, strict=True):
        batch = batch.append_column(name, pa.array(np.where(some, score, 0.0).astype(float)))
    return batch


def document_scores(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source"), rounds: int = 2) -> DataFrame:
    """doc_id, word_score, page_score and score of each row of `docs`, as `score_documents` gives
    them. The texts are read only once."""
    features = _saved_features(docs, labels, [c for c in metadata if c in docs.columns])
    model = _fitted(features, rounds)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_scores(batch.select(["doc_id"]), model, *_read(batch), batch["some"].to_numpy(zero_copy_only=False))

    return features.select("doc_id", "words", "page", "some").mapInArrow(judge, "doc_id bigint, word_score double, page_score double, score double")


def score_documents(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source"), rounds: int = 2) -> DataFrame:
    """`docs` with word_score, page_score and score (in place of any such columns): how likely
    each document is a good one, from 0 to 1.

    A text without words, null ones included, scores 0 in all. Without enough labels, every
    other text scores 1. Repeated rows score alike.
    """
    metadata = [c for c in metadata if c in docs.columns]
    model = fit(docs, labels, metadata, rounds)
    own = docs.drop(*_SCORES)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield _with_scores(batch, model, *_features(batch, texts, metadata), np.array([bool(t.strip()) for t in texts]))

    return own.mapInArrow(judge, StructType([*own.schema, *[StructField(name, DoubleType()) for name in _SCORES]]))

r"""Format conversations for training as windows of whole turns within a token budget.

A turn is written `<turn ROLE>TEXT</turn>` and a line end. Inside roles and texts, `\`, `<`
and `>` get a backslash before them, so no text can end a turn or start one, and `read_turns`
gives back exactly what was written.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from feedstream.llm.tables import partitions
from feedstream.llm.tokens import encoder
from feedstream.llm.words import slices

_CONTROL = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.S)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_WINDOW = "window int, first_turn bigint, repeated int, n_tokens bigint, text string, loss array<struct<start:bigint,stop:bigint>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> str:
    return f"<turn {escape(role)}>{escape(text)}</turn>\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


class _Conversation:
    """Turns of one conversation that the next window may still need."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple[str, str, int] | None = None
        self.turns: list[tuple[str, str, int]] = []
        self.repeated = self.window = self.seen = 0

    def _used(self) -> int:
        return (self.system[2] if self.system else 0) + sum(t[2] for t in self.turns)

    def add(self, turn: tuple[str, str, int]) -> list[tuple]:
        """Take the next turn; a window that is full without it comes back."""
        out = []
        if not self.seen and turn[0] == "system" and 2 * turn[2] <= self.budget:
            self.seen, self.system = 1, turn
            return out
        if len(self.turns) > self.repeated and self._used() + turn[2] > self.budget:
            out.append(self.close())
            room = min(self.history, self.budget - turn[2] - (self.system[2] if self.system else 0))
            sums = [0, *accumulate(t[2] for t in self.turns)]
            self.turns = self.turns[bisect_left(sums, sums[-1] - max(0, room)) :]
            self.repeated = len(self.turns)
        self.turns.append(turn)
        self.seen += 1
        return out

    def close(self) -> tuple:
        """(window, first new turn, repeated turns, tokens, text, loss spans)."""
        text, size, loss = [], 0, []
        again = self.repeated + bool(self.system and self.window)
        new = self.seen - len(self.turns) + self.repeated - bool(self.system and not self.window)
        for i, (role, said, _) in enumerate([*([self.system] if self.system else []), *self.turns]):
            head, body = f"<turn {escape(role)}>", escape(said)
            if role == "assistant" and i >= again:
                loss.append({"start": size + len(head), "stop": size + len(head) + len(body)})
            text += [head, body, "</turn>\n"]
            size += len(head) + len(body) + len("</turn>\n")
        self.window += 1
        return self.window - 1, new, again, self._used(), "".join(text), loss


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of every conversation: conv_id, window (from 0), first_turn (the place of its
    first new turn, from 0), repeated (turns at its start that an earlier window had),
    n_tokens, text, and loss: spans of characters in `text` to train on.

    Turns are ordered by `turn`, then role and text; nulls come first and read as empty
    texts, and repeated rows are repeated turns. A window holds whole turns of at most
    `budget` tokens as written, marks included; a longer turn gets a window without history. A system turn at
    the start opens every window, unless it fills over half the budget. Each window repeats
    the latest turns of the one before, up to `history` tokens. Only an assistant's new
    turns are trained on, so each counts once.

    Texts are tokenized where they lie. A conversation's turns then pass through one task in
    order, which holds one window at a time however long the conversation is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch, texts in slices(batches):
            turns = zip(batch.column("role").to_pylist(), texts, strict=True)
            counts = [len(x) // 4 for x in encode([write_turn(role or "", text.decode()) for role, text in turns])]
            yield batch.append_column("tokens", pa.array(counts, pa.int64()))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, kind = None, None, None
        out: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 7
            types = [kind, pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.string(), _SPANS]
            names = ["conv_id", "window", "first_turn", "repeated", "n_tokens", "text", "loss"]
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
            out.clear()
            return made

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens")), strict=True):
                if state is None or conv != key:
                    if state:
                        out.append((key, *state.close()))
                    key, state = conv, _Conversation(budget, history)
                out += [(key, *w) for w in state.add((role or "", text or "", tokens))]
            if out:
                yield batch_of()
        if state:
            out.append((key, *state.close()))
            yield batch_of()

    kinds = dict(turns.dtypes)
    counted = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        count, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, tokens bigint"
    )
    ordered = counted.repartition(partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(windows, f"conv_id {kinds['conv_id']}, {_WINDOW}")


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows say, one row for each conversation: n_turns, turns_sha256 (of
    every turn's role, line end, text, line end), loss_chars and loss_sha256 (of all text to
    train on) and formatted_chars.

    Takes the rows of `format_conversations` as they come: a conversation's windows stand
    together and in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = kind = None
        out = []

        def row() -> tuple:
            return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, window, repeated, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "window", "repeated", "text", "loss")), strict=True):
                if window == 0:
                    if state:
                        out.append(row())
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["stop"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            if out:
                yield batch_of(out)
                out = []
        if state:
            yield batch_of([*out, row()])

    kind = dict(windows.dtypes)["conv_id"]
    return windows.mapInArrow(read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")

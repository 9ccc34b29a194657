"""Token ids of whole texts from a byte-level tokenizer file, word by word.

Such a tokenizer joins one space with the word after it and never merges across that
border. So a text can be cut before every single space between two other characters, and
most pieces are words already seen, whose ids are remembered.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words remembered by a worker process; beyond it, it starts afresh. Bounds memory only.
REMEMBERED = 800_000
#: How byte-level tokenizers of this kind part texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=\S)(?= \S)")


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes stand
    for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids as `tokenizers` gives them. New words go through the same vocabulary in `tiktoken`,
    which is several times faster; words with a special token, and those that open a text, do not."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        special = {t["content"] for t in made.get("added_tokens", [])}
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in word): i for word, i in made["model"]["vocab"].items() if word not in special}
        self._words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def _word(self, word: str) -> bytes:
        if self._special.search(word):
            return self._ids([word])[0]
        ids = self._words.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words = [t.split(" ") for t in texts]
        seen = set().union(*words)
        odd = {w for w in seen if not w or w[0].isspace() or w[-1].isspace()}
        if odd:  # white space beside a space: cut those texts with more care
            for i, own in enumerate(words):
                if not odd.isdisjoint(own):
                    first, *rest = _BORDER.split(texts[i])
                    words[i] = [first, *(w[1:] for w in rest)]
                    seen.update(words[i])
        fresh = list(seen - self._known.keys())
        if len(self._known) + len(fresh) > REMEMBERED:
            self._known.clear()
            fresh = list(seen)
        self._known.update((w, self._word(" " + w)) for w in fresh)
        heads = self._ids([w[0] for w in words])
        return [head + b"".join(map(self._known.__getitem__, own[1:])) for head, own in zip(heads, words, strict=True)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file."""
    return Encoder(path)

"""Plain-Python models of the feed's rules, used as brute-force checks in tests."""

from __future__ import annotations

import datetime
import json
import re

ISO_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$")

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
MICROSECOND = datetime.timedelta(microseconds=1)

TWEET_FIELDS = [("Id", "long"), ("text", "str"), ("userScreenName", "str"), ("tweetDate", "ts")]
INFO_FIELDS = [("Id", "long"), ("favCount", "int"), ("retweetCount", "int"), ("tweetLang", "str"), ("country", "str")]


def split_tokens(text: str) -> list[str]:
    """Tokens of a text split on U+0020, dropping trailing empty tokens (the JDK's rule)."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def keyword_matches(text, keyword) -> bool:
    if text is None or keyword is None:
        return False
    return any(keyword in tok for tok in split_tokens(text))


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode_record(payload, fields):
    """(valid, values) of a JSON payload under the record rules, or (False, None)."""
    if payload is None:
        return False, None
    text = bytes(payload).decode("utf-8", "replace")
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    values = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            values[name] = None
            continue
        if kind in ("long", "int"):
            bits = 63 if kind == "long" else 31
            if type(v) is not int or not -(2**bits) <= v < 2**bits:
                return False, None
        elif kind == "str":
            if type(v) is not str:
                return False, None
        elif kind == "ts":
            if type(v) is int:
                if not -62135596800000 <= v <= 253402300799999:
                    return False, None
                v = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(milliseconds=v)
            elif type(v) is str and ISO_INSTANT.match(v):
                try:
                    v = datetime.datetime.fromisoformat(v.replace("Z", "+00:00"))
                except ValueError:
                    return False, None
                if v.tzinfo is None:
                    return False, None
            else:
                return False, None
        values[name] = v
    return True, values


def decode_text(payload):
    return None if payload is None else bytes(payload).decode("utf-8", "replace")

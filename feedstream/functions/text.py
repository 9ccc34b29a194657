"""Column functions for post text and message payload bytes.

All of them are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_newlines(text: ColumnOrName) -> Column:
    """Put a text on one line: each line feed becomes one space.

    Nothing else changes: no trimming or collapsing, and carriage returns and tabs stay.
    A null text stays null.
    """
    return F.replace(_col(text), F.lit("\n"), F.lit(" "))


def only_spaces(text: ColumnOrName) -> Column:
    """True for a non-empty text made only of U+0020 spaces."""
    t = _col(text)
    return (t != F.lit("")) & (F.trim(t, F.lit(" ")) == F.lit(""))


def keyword_matches(text: ColumnOrName, keyword: str) -> Column:
    """Whether some space-separated token of `text` contains `keyword`.

    Tokens are split on U+0020 only; the keyword is a case-sensitive literal (no pattern
    characters, no case folding, no Unicode normalization) and may match inside a word.
    The predicate is chosen when the plan is built, so that the common case is a plain
    `contains`, which Spark pushes down to the Parquet scan:

    * a keyword holding a space never matches, because no token holds a space;
    * the empty keyword matches any non-null text except one made only of spaces, which
      has no tokens at all (the empty text has one empty token, so it matches);
    * any other keyword matches exactly when the text contains it, since a match that
      holds no space cannot cross a token boundary.

    A null text gives null, which a filter drops.
    """
    if not isinstance(keyword, str):
        raise TypeError(f"keyword must be a string, got {type(keyword).__name__}")
    t = _col(text)
    if " " in keyword:
        return F.lit(False)
    if keyword == "":
        return t.isNotNull() & ~only_spaces(t)
    return t.contains(keyword)


def keyword_column_matches(text: ColumnOrName, keyword: ColumnOrName) -> Column:
    """Row-wise form of `keyword_matches`, for a keyword that is itself a column.

    Used to match many keyword rules at once; a null keyword matches nothing.
    """
    t, k = _col(text), _col(keyword)
    return (
        F.when(k.isNull() | t.isNull(), F.lit(False))
        .when(k.contains(" "), F.lit(False))
        .when(k == F.lit(""), ~only_spaces(t))
        .otherwise(t.contains(k))
    )


def encode_text(text: ColumnOrName) -> Column:
    """The UTF-8 bytes of a text, whatever the platform charset."""
    return F.encode(_col(text), "UTF-8")


def decode_text(payload: ColumnOrName) -> Column:
    """Payload bytes read as UTF-8 text without ever failing.

    Each maximal invalid byte sequence becomes one U+FFFD. A null payload stays null and
    an empty one gives the empty string. (`decode` would raise on bad bytes instead.)
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def message_key(post_id: ColumnOrName) -> Column:
    """The message key of a post: its 64-bit id in decimal digits, with no rounding."""
    return _col(post_id).cast("string")

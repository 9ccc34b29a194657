"""Keyword selection of statuses: one keyword, or a whole table of keyword rules at once."""

from __future__ import annotations

import importlib.util
import math
import uuid

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.functions.text import keyword_matches

# Rule tables up to this size are compiled into the plan, one literal predicate per rule,
# and checked rule by rule in generated code. It is the fastest way for a handful of
# rules, and its cost grows with the number of rules.
MAX_LOOP_RULES = 64

# Larger tables are compiled into Aho-Corasick automata of about these sizes at most, broadcast
# to the tasks, so each text is scanned once per automaton however many rules it holds.
MAX_AUTOMATON_RULES = 200_000
MAX_AUTOMATON_CHARS = 8_000_000


def filter_keyword(statuses: DataFrame, keyword: str, *, text: str = "text") -> DataFrame:
    """Statuses whose text contains `keyword` inside some space-separated token.

    Works on batch and streaming DataFrames; all columns and repeated rows are kept. The
    filter looks at the text as delivered, before any flattening.
    """
    return statuses.where(keyword_matches(text, keyword))


def _match_inline(
    statuses: DataFrame, rules: DataFrame, text: str, keyword: str, keywords: list[str]
) -> DataFrame:
    """Pair statuses with a handful of rules compiled into the plan as literal predicates.

    Each distinct keyword becomes `keyword_matches(text, <keyword>)`, so the whole check
    is one code-generated projection; only matching (status, keyword) pairs are emitted,
    and the rule columns come back through a broadcast equi-join on the keyword.
    """
    keywords = sorted(set(keywords))
    hits = F.array_compact(
        F.array(*[F.when(keyword_matches(F.col(text), kw), F.lit(kw)) for kw in keywords])
        if keywords
        else F.array().cast("array<string>")
    )
    matched = statuses.select("*", F.explode(hits).alias("_kw"))
    keyed = rules.withColumn("_kw", F.col(keyword))
    return matched.join(F.broadcast(keyed), "_kw").drop("_kw")  # a handful of rules


# Automata that this Python worker has built, by name; they serve all of its tasks.
_BUILT: dict[str, object] = {}


def _automaton(name: str, keywords: Broadcast):
    if name not in _BUILT:
        import ahocorasick

        _BUILT[name] = automaton = ahocorasick.Automaton()
        for kw in filter(None, keywords.value):
            automaton.add_word(kw, kw)
        automaton.make_automaton()
    return _BUILT[name]


def _found_keywords(text: Column, keywords: list[str], shared: Broadcast) -> Column:
    """The distinct ones of `keywords` that each text holds, in one scan of the text."""
    name, has_empty, has_others = uuid.uuid4().hex, "" in keywords, any(keywords)

    @F.pandas_udf("array<string>")
    def scan(texts: pd.Series) -> pd.Series:
        automaton = _automaton(name, shared) if has_others else None

        def found(t):
            if t is None:
                return None
            hits = {kw for _, kw in automaton.iter(t)} if automaton else set()
            return list(hits | {""}) if has_empty and (t == "" or t.strip(" ")) else list(hits)

        return texts.map(found)

    return scan(text)


def _match_with_automata(
    statuses: DataFrame, rules: DataFrame, text: str, keyword: str, chunks: int
) -> DataFrame:
    """Pair statuses with rules by scanning each text once with every broadcast automaton.

    Each chunk of keywords is collected and broadcast on its own. Only the text goes through
    Python; all automata are columns of one projection, so the statuses are read once.
    """
    if importlib.util.find_spec("ahocorasick") is None:
        raise ImportError("matching a large table of keyword rules needs the pyahocorasick package")
    context = statuses.sparkSession.sparkContext
    keywords = rules.select(keyword).distinct()
    found = []
    for chunk in range(chunks):
        own = [r[0] for r in keywords.where(F.pmod(F.xxhash64(keyword), F.lit(chunks)) == chunk).collect()]
        if own:
            found.append(_found_keywords(F.col(text), own, context.broadcast(own)))
    hits = F.concat(*found) if found else F.array().cast("array<string>")
    matched = statuses.select("*", F.explode(hits).alias("_kw"))
    return matched.join(rules.withColumn("_kw", F.col(keyword)), "_kw").drop("_kw")


def match_keywords(
    statuses: DataFrame,
    rules: DataFrame,
    *,
    text: str = "text",
    keyword: str = "keyword",
    max_loop_rules: int = MAX_LOOP_RULES,
    max_automaton_rules: int = MAX_AUTOMATON_RULES,
) -> DataFrame:
    """Pair each status row with every keyword rule it satisfies.

    Returns the status columns plus the rule columns, one row per (rule row, matching
    status row), so repeated statuses and repeated rules give repeated pairs. A null
    keyword matches nothing. `statuses` may be streaming; `rules` is a batch table.

    The rule table is measured first (rows and keyword characters):

    * up to `max_loop_rules` rows it is compiled into the plan as one literal predicate
      per rule, checked in the task that reads each status, with no join or shuffle of
      the statuses;
    * a larger one is broadcast as Aho-Corasick automata of about
      `max_automaton_rules` rules and MAX_AUTOMATON_CHARS characters each at most, which scan every text as it is read.
      This needs the pyahocorasick package.
    """
    live_rules = rules.where(F.col(keyword).isNotNull() & ~F.col(keyword).contains(" "))
    if max_loop_rules >= 0:
        first_rules = [r[0] for r in live_rules.select(keyword).limit(max_loop_rules + 1).collect()]
        if len(first_rules) <= max_loop_rules:
            return _match_inline(statuses, live_rules, text, keyword, first_rules)
    size = live_rules.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length(keyword)), F.lit(0)).alias("chars")
    ).first()
    chunks = max(1, math.ceil(size.n / max_automaton_rules), math.ceil(size.chars / MAX_AUTOMATON_CHARS))
    return _match_with_automata(statuses, live_rules, text, keyword, chunks)

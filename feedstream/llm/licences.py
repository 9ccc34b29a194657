"""Find licence statements in texts by ordered signatures.

A few signal words (`license`, `gpl`, ...) mark the places worth looking at. The words around
a place are tried against the signatures whose keyword stands among them. A signature is a
regular expression with a rank; where one detection lies inside another of the same or a
better rank, it is dropped.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.contamination import let, split_words

#: Phrases that are always counted, each place on its own, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that mark a place to look at.
SIGNALS = [
    "license", "licence", "licensed", "licenced", "licenses", "licences", "relicensed", "sublicensed", "unlicense", "copyleft",
    "gpl", "gplv2", "gplv3", "lgpl", "lgplv2", "lgplv3", "agpl", "agplv3", "mpl", "epl", "cddl", "eupl", "cc0", "wtfpl", "ofl", "bsl", "sspl",
]

#: Licences by label: the keyword that must be near, and how texts name them, in words of
#: digits and letters with A-Z in lower case. The keyword stands in every spelling of its row.
NAMES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit", "massachusetts", "massachusetts institute of technology"),
    ("mit-0", "mit", "mit 0|mit no attribution"),
    ("apache", "apache", "apache|apache software"),
    ("apache-1.1", "apache", "apache (?:software )?(?:version |v)?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?(?:version |v)?2(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version| v|v| )?2(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version| v|v| )?3(?: 0)?(?: or later| only)?"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v|v| )?2 1(?: or later| only)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version| v|v| )?3(?: 0)?(?: or later| only)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("agpl", "agpl", "(?:gnu )?agpl(?:(?: version| v|v| )?3(?: 0)?)?(?: or later| only)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("fdl", "documentation", "(?:gnu )?free documentation"),
    ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", "zero clause bsd"),
    ("isc", "isc", "isc"),
    ("isc", "consortium", "internet systems consortium"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-2.0", "mpl", "mpl(?: version| v|v| )?2(?: 0)?"),
    ("epl", "eclipse", "eclipse public"),
    ("epl-2.0", "epl", "epl(?: version| v|v| )?2(?: 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "distribution", "common development and distribution"),
    ("eupl", "eupl", "eupl(?: 1 [12])?"),
    ("eupl", "union", "european union public"),
    ("cc-by", "creative", "creative commons attribution"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by", "by", "cc by(?: [234] [05])?"),
    ("cc-by-sa", "sa", "cc by sa(?: [234] [05])?"),
    ("cc-by-nc", "nc", "cc by nc(?: (?:sa|nd))?(?: [234] [05])?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wtfpl", "want", "do what the fuck you want to public"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost", "boost", "boost(?: software)?"),
    ("artistic", "artistic", "artistic(?: 2(?: 0)?)?"),
    ("python", "python", "python(?: software foundation)?"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("ofl", "font", "(?:sil )?open font"),
    ("ms-pl", "microsoft", "microsoft (?:public|reciprocal)"),
    ("bsl", "business", "business source"),
    ("sspl", "sspl", "sspl"),
    ("sspl", "server", "server side public"),
    ("odbl", "database", "open database|odc open database"),
    ("elastic", "elastic", "elastic(?: 2(?: 0)?)?"),
]

#: How statements are built around a name, best first. The signal word stands in <>.
FORMS = [
    r"spdx <license> identifier (?:NAME)\b",
    r"<(?:re|sub)?licen[sc]ed> under (?:the )?(?:terms of )?(?:the )?(?:NAME)\b",
    r"\b(?:NAME) <licen[sc]es?>(?: (?:version |v)?[1-4](?: \d)?\b)?",
    r"<licen[sc]es?> (?:is |are |type )?(?:NAME)\b",
]
#: What licences say themselves, for texts that hold one without its name: label, keyword and
#: sentence. The word in <> marks the place to look at.
SENTENCES = [
    ("mit", "charge", "permission is <hereby> granted free of charge to any person obtaining a copy"),
    ("boost", "organization", "permission is <hereby> granted free of charge to any person or organization obtaining a copy"),
    ("isc", "fee", "permission to use copy modify and(?: or)? distribute this software (?:and its documentation )?for any purpose with or without fee is <hereby> granted"),
    ("bsd", "binary", "<redistribution> and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "promote", "names? of (?:its|any|the) contributors may be used to <endorse> or promote products"),
    ("zlib", "plainly", "<altered> source versions must be plainly marked as such"),
    ("unlicense", "domain", "free and <unencumbered> software released into the public domain"),
    ("gpl", "redistribute", "free software you can <redistribute> it and or modify it under the terms of the gnu general"),
    ("lgpl", "lesser", "free software you can <redistribute> it and or modify it under the terms of the gnu lesser"),
    ("wtfpl", "verbatim", "everyone is permitted to copy and distribute <verbatim> or modified copies of this"),
]
_MARKS = sorted({re.search("<(.+)>", sentence)[1] for *_, sentence in SENTENCES})

#: A name that is a signal word itself needs no statement around it.
ALONE = {n: label for n, label in zip(SIGNALS[8:], ["unlicense", "copyleft", "gpl", "gpl-2.0", "gpl-3.0", "lgpl", "lgpl", "lgpl-3.0", "agpl", "agpl", "mpl", "epl", "cddl", "eupl", "cc0", "wtfpl", "ofl", "bsl", "sspl"], strict=True)}


def signatures() -> list[tuple[int, str, str, str]]:
    """(rank, label, keyword, pattern), best rank first."""
    stated = [(rank, label, keyword, form.replace("NAME", name)) for rank, form in enumerate(FORMS, 1) for label, keyword, name in NAMES]
    stated += [(1, *sentence) for sentence in SENTENCES]
    return stated + [(len(FORMS) + 1, label, f"<{word}>", f"<{word}>") for word, label in ALONE.items()]


_REACH = 20


def _found(words: Column, places: Column) -> Column:
    """Detections (start, stop, rank, label) around signal words."""
    rules = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(n).alias("label"), F.lit(k).alias("keyword"), F.lit(p).alias("pattern")) for r, n, k, p in signatures()])
    spaces = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))

    def around(place: Column) -> Column:
        before = F.slice(words, F.greatest(place - _REACH, F.lit(0)) + 1, F.least(place, F.lit(_REACH)))
        after = F.slice(words, place + 2, F.lit(_REACH))
        return F.concat_ws(" ", before, F.concat(F.lit("<"), F.get(words, place), F.lit(">")), after)

    def detect(place: Column, text: Column) -> Column:
        near = F.filter(rules, lambda r: F.contains(text, r["keyword"]))
        found = F.transform(near, lambda r: F.struct(F.regexp_substr(text, r["pattern"]).alias("m"), r.alias("r")))
        return F.transform(
            F.filter(found, lambda f: f["m"].isNotNull()),
            lambda f: F.struct(
                (place - spaces(F.substring_index(f["m"], "<", 1))).alias("start"),
                (-(place + spaces(F.substring_index(f["m"], ">", -1)) + 1)).alias("stop"),  # negative: of equal starts, the longest is sorted first
                f["r"]["rank"].alias("rank"), f["r"]["label"].alias("label"),
            ),
        )

    return F.flatten(F.transform(places, lambda p: let(around(p), lambda text: detect(p, text))))


def _outermost(found: Column) -> Column:
    """Ranks and labels of detections that lie inside no other of the same or a better rank."""
    ranks = range(1, len(FORMS) + 2)
    start = F.struct(*[F.lit(0).alias(f"r{r}") for r in ranks], F.array().cast("array<struct<rank:int,label:string>>").alias("kept"))

    def step(seen: Column, x: Column) -> Column:
        inside = reduce(lambda a, b: a | b, [(x["rank"] >= r) & (seen[f"r{r}"] >= -x["stop"]) for r in ranks])
        ends = [F.when(x["rank"] == r, F.greatest(seen[f"r{r}"], -x["stop"])).otherwise(seen[f"r{r}"]).alias(f"r{r}") for r in ranks]
        kept = F.array_union(seen["kept"], F.array(F.struct(x["rank"].alias("rank"), x["label"].alias("label"))))
        return F.struct(*ends, F.when(inside, seen["kept"]).otherwise(kept).alias("kept"))

    return F.aggregate(F.array_sort(found), start, step, lambda seen: seen["kept"])


def _phrases(words: Column, places: Column) -> Column:
    """(start, label) of every place of a phrase; all phrases end in `license`."""

    def at(place: Column) -> Column:
        made = []
        for phrase, label in PHRASES.items():
            own = phrase.split()
            fits = reduce(lambda a, b: a & b, [F.get(words, place - (len(own) - 1 - i)) == w for i, w in enumerate(own)])
            made.append(F.when(fits, F.struct((place - (len(own) - 1)).alias("start"), F.lit(label).alias("label"))))
        return F.array_compact(F.array(*made))

    return F.flatten(F.transform(places, at))


def licence_statements(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, phrases (start, label), statements (rank, label; 1 is best) for every
    row of `docs`.

    Words are runs of digits, letters and characters beyond ASCII, in lower case, counted from
    0. Null and empty texts have none. Everything is found within a row, so repeated rows
    repeat their results.
    """
    signal = lambda w, i: F.when(w.isin(SIGNALS + _MARKS), i)

    def scan(words: Column) -> Column:
        places = F.array_compact(F.transform(words, signal))
        return let(places, lambda p: F.struct(
            F.size(words).cast("long").alias("n_words"), _phrases(words, p).alias("phrases"), _outermost(_found(words, p)).alias("statements")
        ))

    return docs.select("doc_id", let(split_words(F.lower("text")), scan).alias("s")).select("doc_id", "s.*")

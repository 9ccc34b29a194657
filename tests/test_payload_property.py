"""Generated payloads (made up for the test, many deliberately broken): Spark's record
decoding must agree with the plain-Python model on validity and on every value."""

from __future__ import annotations

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models
from feedstream.functions.records import decode_records
from feedstream.schemas import TWEET, TWEET_INFO

names = st.sampled_from(["Id", "text", "userScreenName", "tweetDate", "favCount", "retweetCount", "tweetLang", "country", "id", "extra"])
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.integers(-(2**31) - 5, 2**31 + 5),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.sampled_from(["2026-11-05T08:15:02.123Z", "2026-11-05T08:15:02+02:00", "2026-11-05 08:15:02", "2026-11-05T08:15"]),
    st.integers(-62135596800000 - 5, 253402300799999 + 5),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.text(max_size=3), inner, max_size=2), max_leaves=3)


def render(pairs, number_style, junk, space, dup):
    parts = []
    for k, v in pairs:
        text = json.dumps(v, ensure_ascii=False)
        if number_style and isinstance(v, int) and not isinstance(v, bool):
            text = {"exp": f"{v}e0", "frac": f"{v}.0"}[number_style]
        parts.append(f"{json.dumps(k)}:{text}")
    if dup and pairs:
        parts.append(parts[0])
    return f"{space}{{{','.join(parts)}}}{space}{junk}"


payloads = st.one_of(
    st.builds(
        render,
        st.lists(st.tuples(names, values), max_size=5, unique_by=lambda kv: kv[0]),
        st.sampled_from([None, None, None, "exp", "frac"]),
        st.sampled_from(["", "", "", " x", "}", "]", ",0]", "{}"]),
        st.sampled_from(["", " ", "\n\t"]),
        st.booleans(),
    ).map(lambda s: s.encode()),
    values.map(lambda v: json.dumps(v).encode()),
    st.binary(max_size=12),
)


@settings(max_examples=3, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate])
@given(batch=st.lists(payloads, min_size=300, max_size=300))
def test_decoding_agrees_with_model(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "message_id BIGINT, value BINARY")
    for schema, fields in ((TWEET, models.TWEET_FIELDS), (TWEET_INFO, models.INFO_FIELDS)):
        ts = [f.name for f in schema.fields if f.dataType.simpleString() == "timestamp"]
        cols = [F.unix_micros(F.col(c)).alias(c) if c in ts else F.col(c) for c in [f.name for f in schema.fields]]
        got = {r.message_id: r for r in decode_records(df, schema, mode="PERMISSIVE").select("message_id", "valid", *cols).collect()}
        for i, payload in enumerate(batch):
            ok, vals = models.decode_record(payload, fields)
            assert got[i].valid is ok, payload
            if ok:
                for name, kind in fields:
                    want = vals[name]
                    if kind == "ts" and want is not None:
                        want = (want - models.EPOCH) // models.MICROSECOND
                    assert got[i][name] == want, (payload, name)

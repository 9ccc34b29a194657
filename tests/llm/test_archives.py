"""WARC archives: exact round trips, ranges of any size, and damaged files."""

from __future__ import annotations

import gzip
import io
import random

import pytest

from feedstream.llm import archives

SCHEMA = "record_id string, uri string, payload string, path string"


def pages():
    """Pages made up for the test: copies, empty and null ones, and payloads that look like archives."""
    rng = random.Random(5)
    said = [bytes(rng.choices(b"abc <>\r\n", k=rng.randint(0, 3000))).decode() for _ in range(300)]
    said[50:120] = [said[50]] * 70
    said += [None, "", "WARC/1.1\r\n\r\n", "\x1f\x8b\x08 WARC/1.1", "é" * 200_000]
    return [(f"urn:page:{i:05}", None if i % 50 == 0 else f"http://a.b/{i}?q= x\r\ny", text, "x") for i, text in enumerate(said)]


@pytest.mark.parametrize("range_bytes", [700, 64_000_000])
def test_round_trip(spark, scratch, range_bytes):
    given, folder = pages(), scratch("archives")
    marked = archives.with_revisits(spark.createDataFrame(given, SCHEMA).repartition(3), least_bytes=1)
    archives.write_archives(marked, folder)
    rows = archives.read_archives(spark, folder, range_bytes=range_bytes).collect()
    found = {r.record_id: r for r in rows}
    assert len(rows) == len(found) == len(given)
    latest = {text: i for i, _, text, _ in given if text}
    for i, uri, text, _ in given:
        payload = (text or "").encode()
        r, keeps = found[i], not text or latest[text] == i
        assert (r.record_type, r.refers_to) == (("response", None) if keeps else ("revisit", latest[text]))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.payload_digest(payload))
        assert r.payload == (payload if keeps else None)
        assert r.uri == (uri and uri.replace(" ", "%20").replace("\r\n", "%0D%0A"))
    with pytest.raises(ValueError, match="exists already"):
        archives.write_archives(marked, folder)


def test_every_record_has_one_range_and_damage_stays_local():
    made = [archives.record(f"urn:{i}", None, random.Random(i).randbytes(i * 40), None, "2020-01-01T00:00:00Z") for i in range(60)]
    members = [gzip.compress(r) for r in made]
    # Damage made up for the test: a broken record, bytes that only open like a member, a cut end.
    members[20] = members[20][:200] + b"\0" * 99 + members[20][299:]
    members[40] = archives.MAGIC + b"nothing" + archives.MAGIC
    data = b"".join(members) + members[5][:30]
    whole = [r for i, r in enumerate(made) if i not in (20, 40)]
    for step in (1, 37, 1000, len(data)):
        found = [r for at in range(0, len(data), step) for r in archives.records_in(io.BufferedReader(io.BytesIO(data)), at, min(at + step, len(data)))]
        assert [r for _, r in found] == whole
        assert all(data[place:].startswith(archives.MAGIC) for place, _ in found)


def test_pages_without_ids_and_no_pages(spark, scratch):
    rows = [(None, None, "same", "x"), (None, None, "same", "x"), ("urn:a", None, "same", "x")]
    archives.write_archives(archives.with_revisits(spark.createDataFrame(rows, SCHEMA)), first := scratch("archives"))
    assert sorted((r.record_type, bytes(r.payload)) for r in archives.read_archives(spark, first).collect()) == [("response", b"same")] * 3
    archives.write_archives(archives.with_revisits(spark.createDataFrame([], SCHEMA)), none := scratch("archives"))
    assert archives.read_archives(spark, none).count() == 0

"""Line removal against plain Python, and its index after documents came and went."""

from __future__ import annotations

from array import array
from collections import Counter

import numpy as np
import pytest

from sensorcast.llm import repeated_lines

# Made-up texts with shared lines, odd white space, blank lines and a text that is null.
TEXTS = [f"Menu\n \t\nown line {i % 7}\r\n  mEnu \x0b\nÉcole\x1c\n{'école' if i % 2 else 'École'}" for i in range(12)] + [None, "", "\n\n", "Menu", "x" * 100_000 + "\nmenu", "own line 3"]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "src") for i, t in enumerate(texts)], "doc_id bigint, text string, keys string")


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def expected(texts, counted, least):
    n = Counter(k for t in counted for k in {key(line) for line in (t or "").split("\n")} - {""})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if n[key(line)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def result(docs, index):
    return [(r.text, r.n_lines, r.n_dropped) for r in repeated_lines.drop_common_lines(docs, index).orderBy("doc_id").collect()]


def test_matches_plain_python(spark):
    docs = documents(spark, TEXTS)
    index = repeated_lines.update_index(None, added=docs, min_documents=3)
    assert result(docs, index) == expected(TEXTS, TEXTS, 3)
    odd = docs.unionByName(documents(spark, TEXTS[:1])).unionByName(spark.createDataFrame([(None, "menu\nNew", "")], docs.schema))
    assert [(r.text, r.n_dropped) for r in repeated_lines.drop_common_lines(odd, index).where("doc_id IS NULL").collect()] == [("New", 1)]
    assert repeated_lines.drop_common_lines(odd, index).count() == len(TEXTS) + 2
    nothing = docs.limit(0)
    assert result(nothing, repeated_lines.update_index(None, added=nothing)) == []


def test_lines_return_when_documents_are_removed(spark):
    docs, more = documents(spark, TEXTS), documents(spark, ["own line 3\nBrand new"] * 3 + ["Menu"] * 2, 100)
    index = repeated_lines.update_index(None, added=docs, min_documents=4)
    grown = repeated_lines.update_index(index, added=more)
    everything = [*TEXTS, *["own line 3\nBrand new"] * 3, *["Menu"] * 2]
    assert result(docs, grown) == expected(TEXTS, everything, 4) != expected(TEXTS, TEXTS, 4)
    back = repeated_lines.update_index(grown, removed=more)
    assert result(docs, back) == expected(TEXTS, TEXTS, 4)
    assert {(bytes(r.key), r.n) for r in back.counts.collect()} == {(bytes(r.key), r.n) for r in index.counts.collect()}


def test_many_shards_and_missing_filters(spark, monkeypatch):
    # So few keys per shard that the filters are rebuilt with more shards, of which only some are sent to the tasks.
    docs = documents(spark, ["\n".join(f"line {k}" for k in range(i, 40)) for i in range(20)])
    monkeypatch.setattr(repeated_lines, "SHARD_KEYS", 3)
    monkeypatch.setattr(repeated_lines, "SENT_SHARDS", 4)
    index = repeated_lines.update_index(None, added=docs, min_documents=5)
    assert index.shards == 16
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert result(docs, index) == expected(texts, texts, 5)


def test_filter_finds_all_inserted_and_forgets_removed():
    slots = array("H", bytes(2 * repeated_lines.BUCKETS * repeated_lines.PLACES))
    rng = np.random.default_rng(1)
    keys = list(zip(rng.integers(1, 1 << 16, repeated_lines.SHARD_KEYS).tolist(), rng.integers(0, repeated_lines.BUCKETS, repeated_lines.SHARD_KEYS).tolist(), strict=True))
    assert all(repeated_lines.insert(slots, *k) for k in keys)
    assert all(holds(slots, *k) for k in keys)
    for k in keys:
        repeated_lines.remove(slots, *k)
    assert not any(slots)


def holds(slots, fingerprint, bucket):
    places = repeated_lines.PLACES
    return any(fingerprint in slots[at * places : at * places + places] for at in (bucket, bucket ^ repeated_lines._step(fingerprint)))


def test_whole_table_matches_plain_python(spark, sf01):
    import hashlib

    import pyarrow.parquet as pq

    docs = pq.read_table(f"{sf01}/documents.parquet").to_pydict()
    want = dict(zip(docs["doc_id"], expected(docs["text"], docs["text"], 10), strict=True))
    found = repeated_lines.documents_without_common_lines(spark, sf01).collect()
    assert len(found) == len(want) and any(r.n_dropped for r in found)
    for r in found:
        text, lines, dropped = want[r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (lines, dropped, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("text", ["a\r\nb", "", "\n"])
def test_keys_follow_lines(text):
    assert len(repeated_lines.line_keys(text)) == text.count("\n") + 1

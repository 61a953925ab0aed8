"""Merging landed versions into the corpus: equal to the sequential rule, independent of run grouping, idempotent."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from sensorcast.plans import corpus
from sensorcast.plans.corpus import versions_in_force

T0 = dt.datetime(2026, 3, 2)


def sequential(arrivals):
    in_force = {}
    for rid, path, landed, checksum in sorted(arrivals, key=lambda a: (a[2], a[0])):
        cur = in_force.get(path)
        if cur is not None and cur[3] is not None and checksum is not None and cur[3] == checksum:
            continue
        in_force[path] = (rid, path, landed, checksum)
    return {p: v[0] for p, v in in_force.items()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "recording_id bigint, file_path string, landed_at timestamp, checksum string")


def test_merge_matches_sequential_rule_and_runs(spark):
    rng = random.Random(11)
    arrivals = []
    rid = 0
    for path in ("a", "b", "c", "d"):
        for _ in range(rng.randint(1, 7)):
            rid += 1
            arrivals.append((rid, path, T0 + dt.timedelta(hours=rng.randint(0, 5)), rng.choice(["x", "y", None])))
    expected = sequential(arrivals)
    once = {r.file_path: r.recording_id for r in versions_in_force(frame(spark, arrivals)).collect()}
    assert once == expected

    ordered = sorted(arrivals, key=lambda a: (a[2], a[0]))
    state = None
    for start in range(0, len(ordered), 3):
        merged = versions_in_force(frame(spark, ordered[start : start + 3]), state)
        # Each run's result is stored before the next run, as a refresh writes its state table.
        state = frame(spark, [tuple(r) for r in merged.select("recording_id", "file_path", "landed_at", "checksum").collect()])
    assert {r.file_path: r.recording_id for r in state.collect()} == expected

    again = versions_in_force(frame(spark, ordered), state)
    assert {r.file_path: r.recording_id for r in again.collect()} == expected


def test_refresh_rewrites_only_changed_recordings(spark, sf001):
    folder, out = tempfile.mkdtemp(prefix="refresh-"), tempfile.mkdtemp(prefix="corpus-")
    files = spark.read.parquet(f"{sf001}/sensor_files.parquet").orderBy("landed_at", "recording_id").toPandas()
    spark.read.parquet(f"{sf001}/raw_samples.parquet").write.parquet(f"{folder}/raw_samples.parquet")
    written = {}
    for n in (len(files) // 2, len(files), len(files)):
        spark.createDataFrame(files[:n]).write.mode("overwrite").parquet(f"{folder}/sensor_files.parquet")
        found = corpus.refresh_labelled_corpus(spark, folder, out_dir=out)
        now = {d: sorted(os.listdir(f"{out}/corpus/{d}")) for d in os.listdir(f"{out}/corpus") if "=" in d}
        assert all(now[d] == parts for d, parts in written.items())
        written = now
    once = corpus.refresh_labelled_corpus(spark, sf001)
    assert found.count() > 0 and found.exceptAll(once).isEmpty() and once.exceptAll(found).isEmpty()
    assert spark.read.parquet(f"{out}/in_force").select("batch_id").distinct().count() == 2


def test_labelling_again_replaces_the_corpus(spark, sf001):
    n = [corpus.label_corpus_classes(spark, sf001).count() for _ in range(2)]
    assert n[0] == n[1] > 0

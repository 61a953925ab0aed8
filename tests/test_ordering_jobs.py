"""Block-wise ordering steps against brute force: clock glitches across blocks and sessions across seconds."""

from __future__ import annotations

import datetime as dt
import random

from sensorcast.operators import samples

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def brute_glitches(rows):
    out = {}
    by_rec = {}
    for rid, line, t in rows:
        if t is not None:
            by_rec.setdefault(rid, {})[line] = t
    for rid, lines in by_rec.items():
        ordered = [lines[k] for k in sorted(lines)]
        if len(ordered) < 2:
            continue
        backs = [a - b for a, b in zip(ordered, ordered[1:]) if b < a]
        out[rid] = (len(ordered), len(backs), max(backs) if backs else 0)
    return out


def test_clock_glitches_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for rid in (1, 2, 3):
        t = 0
        line = 0
        for _ in range(400):
            line += rng.choice([1, 1, 2, 40_000])  # gaps, some crossing block boundaries
            t += rng.choice([20_000, 20_000, -5_000_000])  # clock jumps backwards now and then
            ts = None if rng.random() < 0.1 else t
            rows.append((rid, line, ts))
            if rng.random() < 0.05:
                rows.append((rid, line, ts))  # exact copy of a reading
    rows.append((4, 1, 5))  # a recording with one timed line gives no row
    df = spark.createDataFrame(
        [(r, l, None if t is None else EPOCH + dt.timedelta(microseconds=t)) for r, l, t in rows],
        "recording_id bigint, line_no bigint, recorded_at timestamp",
    )
    got = {r.recording_id: (r.n_timed, r.n_glitches, r.max_back_us) for r in samples.clock_glitches(df).collect()}
    assert got == brute_glitches(rows)


def brute_sessions(times, gap_us):
    times = sorted(times)
    sessions = [[times[0]]]
    for t in times[1:]:
        if t - sessions[-1][-1] > gap_us:
            sessions.append([t])
        else:
            sessions[-1].append(t)
    return [(s[0], s[-1], len(s)) for s in sessions]

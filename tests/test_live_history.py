"""Speed episodes and arrival delays against plain Python, on made-up decisions and feeds."""

from __future__ import annotations

import json
import math
import random
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from sensorcast.operators.episodes import speed_episodes
from sensorcast.operators.quantiles import exact_percentiles

START = 1_772_409_600


def plain_episodes(decisions, gap):
    found, last = [], {}
    for sender, at, label in sorted(decisions, key=lambda d: (str(d[0]), d[1])):
        e = last.get(sender)
        if e and e[3] == label and at - e[2] <= gap:
            e[2], e[4] = at, e[4] + 1
        else:
            last[sender] = e = [sender, at, at, label, 1]
            found.append(e)
    return sorted(map(tuple, found), key=str)


def test_episodes_equal_a_plain_loop(spark):
    rng = random.Random(3)
    # Made-up decisions: steady and flickering senders, silences around the limit, runs over several hours.
    decisions = [(None, START + 3599, "slow"), (None, START + 3600, "slow"), ("gap", START, "fast"), ("gap", START + 30, "fast"), ("gap", START + 61, "fast")]
    decisions += [("between", START + s, label) for s, label in ((3590, "slow"), (3592, "fast"), (3594, "slow"), (3601, "slow"))]
    for sender, change, step in (("steady", 0.001, 1), ("flicker", 0.6, 1), ("sparse", 0.2, 29)):
        at, label = START, "slow"
        for _ in range(4000):
            at += step + (rng.random() < 0.02) * rng.choice([1, 2, 30, 5000])
            label = rng.choice(["slow", "medium", "fast"]) if rng.random() < change else label
            decisions.append((sender, at, label))
    rows = spark.createDataFrame(decisions, "sender string, at bigint, label string").select("sender", F.timestamp_seconds("at").alias("window_start"), "label")
    found = speed_episodes(rows, 30).select("sender", F.unix_timestamp("episode_start"), F.unix_timestamp("episode_end"), "label", "n_seconds")
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_episodes(decisions, 30)


def test_percentiles_of_extreme_values(spark):
    rng = random.Random(5)
    # Made-up values over the whole range of a BIGINT, with ties and a null group.
    groups = {"wide": [rng.randrange(-(2**63), 2**63) for _ in range(500)], "ties": [rng.randrange(-3, 3) for _ in range(500)], None: [-(2**63), 2**63 - 1], "one": [7]}
    rows = spark.createDataFrame([(g, v, n) for g, values in groups.items() for v in values for n in (1, 2)], "g string, v bigint, n int")
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    found = {r.g: r for r in exact_percentiles(rows, ["g"], "v", "n", percents).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        ordered = sorted(v for v in values for _ in range(3))
        assert [found[g][name] for name in percents] == [ordered[math.ceil(len(ordered) * p / 100) - 1] for p in percents.values()]

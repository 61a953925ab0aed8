"""Parsing feed lines: objects, bursts, byte-order marks and the lines that yield no sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorcast.plans import feed_jobs
from sensorcast.sources import feed

# Made-up feed lines for the test, including deliberately broken ones.
LINES = [
    '﻿{"emg_0": 3, "gyro_x": 1.5, "label": "fast", "timestamp": 1774983043046}',
    '  [{"emg_0": 1, "gyro_x": NaN}, {"emg_0": 2, "gyro_x": "2.5", "label": 5}]  ',
    "",
    "   ",
    "emg_0,emg_1,gyro_x",
    '{"emg_0": 4, "gyro_x": ',
    '{"status":"connected","firmware":"2.1","rate_hz":50}',
    '"just a string"',
    "[1, 2]",
    '{"timestamp": 1.5, "gyro_x": "NaN"}',
]


def lines_frame(spark):
    ts = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame([(ts, "band-x", v) for v in LINES], "received_at timestamp, sender string, value string")


def test_reasons_and_counts(spark):
    parsed = feed.with_parsed(lines_frame(spark)).collect()
    reasons = [r.bad_reason for r in parsed]
    assert reasons == [None, None, "blank", "blank", "not_json", "not_json", None, "not_json", "not_json", None]
    assert [r.n_samples for r in parsed] == [1, 2, 0, 0, 0, 0, 1, 0, 0, 1]


def test_sample_fields(spark):
    rows = feed.explode_samples(feed.with_parsed(lines_frame(spark))).orderBy("position").collect()
    assert len(rows) == 5
    first = [r for r in rows if r.emg_0 == 3.0][0]
    assert first.label == "fast" and first.device_ts == 1774983043046 and first.gyro_x == 1.5
    burst = sorted([r for r in rows if r.emg_0 in (1.0, 2.0)], key=lambda r: r.emg_0)
    assert [r.position for r in burst] == [1, 2]
    assert burst[0].gyro_x != burst[0].gyro_x  # NaN written as a number stays NaN
    assert burst[1].gyro_x is None and burst[1].label is None  # quoted number and numeric label become null
    odd = [r for r in rows if r.device_ts is None and r.emg_0 is None and r.label is None]
    assert any(r.gyro_x is None for r in odd)  # quoted "NaN" is a string, so null


def test_parse_json_lines_law(spark):
    df = lines_frame(spark)
    out = feed.parse_json_lines(df)
    assert out.columns[:3] == ["received_at", "sender", "label"]
    assert out.count() == 5
    assert feed.bad_lines(df).groupBy("reason").count().orderBy("reason").collect() == [
        ("blank", 2),
        ("not_json", 4),
    ]
    assert out.where(F.col("sender") != "band-x").count() == 0


# Made-up lines that are almost JSON objects.
BAD_LINES = ['{"emg_0":1} junk', '{"emg_0":1}{"emg_0":2}', "{'emg_0': 1}", '[null,{"emg_0":1}]', '[{"emg_0":1}] x', '{"emg_0":1},{"emg_0":2}', "NaN"]


def values(spark, lines):
    return spark.createDataFrame([(None, None, v) for v in lines], "received_at timestamp, sender string, value string")


def test_lines_that_are_almost_json_give_nothing(spark):
    assert feed.parse_json_lines(values(spark, BAD_LINES)).count() == 0
    assert feed.bad_lines(values(spark, BAD_LINES)).count() == len(BAD_LINES)


def test_quoted_special_number_is_kept_as_label(spark):
    row = feed.parse_json_lines(values(spark, ['{"label":"NaN","emg_0":"NaN","emg_1":NaN}'])).first()
    assert row.label == "NaN" and row.emg_0 is None and row.emg_1 != row.emg_1


def test_inferred_types(spark):
    lines = [
        '{"emg_0":1,"EMG_0":1.5,"a":1,"b":{},"c":null,"d":true,"e":NaN,"f":1.0,"g":12345678901234567890}',
        '[{"emg_0":2,"a":"","d":null,"e":3},\n{"d":false}]',
        "not json",
    ]
    found = {r.field: r.data_type for r in feed_jobs.infer_schema(values(spark, lines)).collect()}
    assert found == {
        "emg_0": "bigint", "EMG_0": "double", "a": "string", "b": "string", "c": "string",
        "d": "boolean", "e": "double", "f": "double", "g": "bigint",
    }

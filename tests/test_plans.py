"""Physical plans: filters and column pruning reach the Parquet scan, copies are removed by hash aggregation."""

from __future__ import annotations

import re

from sensorcast.plans import  summary_jobs


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def sort_aggregate_keys(text: str) -> list[str]:
    """The ``Keys`` line of every sort-based aggregation in a formatted plan."""
    keys, in_sort = [], False
    for line in text.splitlines():
        if line.startswith("("):
            in_sort = "SortAggregate" in line
        elif in_sort and line.startswith("Keys"):
            keys.append(line)
    return keys


def test_recording_summary_plan(spark, sf01, capsys):
    text = plan_text(summary_jobs.summarize_recordings(spark, sf01), capsys)
    assert not [k for k in sort_aggregate_keys(text) if "line_no" in k]
    assert "IsNotNull(gyro_x), Not(EqualTo(gyro_x,0.0))" in text
    assert "quaternion_x" in text and "size_bytes" not in text

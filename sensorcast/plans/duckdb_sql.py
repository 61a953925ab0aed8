"""Building blocks of the reference SQL (DuckDB dialect) that states what the exact jobs return.

The tables are registered as views named ``sensor_files``, ``raw_samples`` and
``live_lines``. The fragments use the same digit and white-space tables as the
Spark expressions, so both engines read file names identically.
"""

from __future__ import annotations

from sensorcast.functions.rotations import DECIMAL_PATTERN
from sensorcast.functions.text import non_ascii_digits, regex_class, whitespace_chars
from sensorcast.schema import CHANNELS, SAMPLE_FEATURES


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def rotations_expr(name: str = "file_name") -> str:
    ws = regex_class(whitespace_chars())
    src, dst = non_ascii_digits()
    stem = f"regexp_replace({name}, '\\.json$', '')"
    text = f"translate(regexp_replace({stem}, '^{ws}+|{ws}+$', '', 'g'), {quote(src)}, {quote(dst)})"
    return (
        f"CASE WHEN suffix({name}, '.json') AND regexp_matches({text}, {quote(DECIMAL_PATTERN)}) "
        f"THEN TRY_CAST(replace({text}, '_', '') AS DECIMAL(18,6)) END"
    )


def label_expr(rot: str = "rotations") -> str:
    return (
        f"CASE WHEN {rot} < 4000 THEN 'slow' WHEN {rot} < 7000 THEN 'medium' "
        f"WHEN {rot} >= 7000 THEN 'fast' END"
    )


ACTIVE = "(gyro_x IS NOT NULL AND gyro_x <> 0)"


def isnan(col: str) -> str:
    """NaN test written so DuckDB cannot fold it away from Parquet row-group statistics (which omit NaN)."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


def h(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


SAMPLE_KEY_TEXT = "CAST(recording_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR)"
SAMPLE_TRAINS = f"({h(chr(39) + '42:' + chr(39) + ' || ' + SAMPLE_KEY_TEXT)} % 100 < 70)"
RECORDING_TRAINS = f"({h(chr(39) + '42:' + chr(39) + ' || CAST(recording_id AS VARCHAR)')} % 100 < 70)"
STAND_IN = f"CASE WHEN emg_0 IS NULL OR {isnan('emg_0')} THEN NULL ELSE ((emg_0 % 3) + 3) % 3 + 0.0 END"


def complete(cols=SAMPLE_FEATURES) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND NOT {isnan(c)})" for c in cols)


def channels(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in CHANNELS)


def summary_lists() -> str:
    return ", ".join(
        f"[{', '.join(f'{fn}({c})' for c in CHANNELS)}] AS {fn}_values" for fn in ("min", "avg", "max")
    )


# Shared CTEs: parsed catalogue, current valid recordings, and the distinct (active) corpus.
PRELUDE = f"""
files AS (
  SELECT *, suffix(file_name, '.json') AS is_recording, {rotations_expr()} AS rotations FROM sensor_files
),
files_l AS (SELECT *, {label_expr()} AS label FROM files),
valid AS (SELECT * FROM files_l WHERE is_recording AND rotations IS NOT NULL),
cur AS (
  SELECT * FROM files_l WHERE is_recording
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, recording_id DESC) = 1
),
current_valid AS (SELECT * FROM cur WHERE rotations IS NOT NULL),
corpus_all AS (
  SELECT s.recording_id, c.file_path, s.line_no, c.rotations, c.label, s.recorded_at, {channels('s.')}
  FROM raw_samples s JOIN current_valid c USING (recording_id)
  QUALIFY row_number() OVER (PARTITION BY s.recording_id, s.line_no) = 1
),
corpus AS (SELECT * FROM corpus_all WHERE {ACTIVE})
"""


def with_prelude(body: str) -> str:
    return f"WITH {PRELUDE.strip()}\n{body.strip()}"


def with_prelude_and(ctes: str, body: str) -> str:
    return f"WITH {PRELUDE.strip()},\n{ctes.strip()}\n{body.strip()}"

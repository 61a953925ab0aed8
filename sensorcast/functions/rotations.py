"""Rotation count and speed class carried by a recording's file name.

A recording is a file whose name ends in ``.json`` (case-sensitive); the rest of
the name, its stem, is the number of rotations. The stem is read as a decimal
number: optional sign, digits of any script with single underscores between
digits, optional fraction and exponent, surrounding white space ignored.
Infinities and NaN are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.functions.text import ascii_digits, strip_whitespace
from sensorcast.schema import CLASS_NAMES, MEDIUM_BELOW, SLOW_BELOW

RECORDING_SUFFIX = ".json"
ROTATIONS_TYPE = "decimal(18,6)"

_DIGITS = "[0-9](?:_?[0-9])*"
# Grammar of a readable stem after digits are mapped to ASCII and white space is stripped.
DECIMAL_PATTERN = f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"


def is_recording(file_name: Column) -> Column:
    """True for names ending in ``.json``, compared case-sensitively."""
    return file_name.endswith(RECORDING_SUFFIX)


def file_stem(file_name: Column) -> Column:
    """The name without its final ``.json``."""
    return F.regexp_replace(file_name, r"\.json$", "")


def rotations_from_filename(file_name: Column) -> Column:
    """Rotation count as ``decimal(18,6)``; null for other files and unreadable names."""
    text = ascii_digits(strip_whitespace(file_stem(file_name)))
    number = F.regexp_replace(text, "_", "").try_cast(ROTATIONS_TYPE)
    return F.when(is_recording(file_name) & text.rlike(DECIMAL_PATTERN), number)


def speed_class(rotations: Column) -> Column:
    """``slow`` below 4000 rotations, ``medium`` below 7000, ``fast`` from 7000; null stays null."""
    slow, medium, fast = CLASS_NAMES
    return (
        F.when(rotations < SLOW_BELOW, slow)
        .when(rotations < MEDIUM_BELOW, medium)
        .when(rotations >= MEDIUM_BELOW, fast)
    )

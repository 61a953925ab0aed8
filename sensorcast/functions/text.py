"""Character classes for stripping white space and reading digits of any script.

Both tables are derived from Unicode data by rule, so Spark and other engines
given the same tables agree exactly.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


@lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every character Python's ``str.isspace`` accepts, in code point order."""
    return "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


@lru_cache(maxsize=1)
def non_ascii_digits() -> tuple[str, str]:
    """(digits, ascii) where ``digits`` holds every non-ASCII decimal digit and ``ascii`` its value."""
    src, dst = [], []
    for c in range(128, sys.maxunicode + 1):
        value = unicodedata.decimal(chr(c), None)
        if value is not None:
            src.append(chr(c))
            dst.append(str(value))
    return "".join(src), "".join(dst)


def regex_class(chars: str) -> str:
    """A regex character class listing ``chars`` as ``\\x{...}`` escapes (Java and RE2 syntax)."""
    return "[" + "".join("\\x{%X}" % ord(c) for c in chars) + "]"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space."""
    ws = regex_class(whitespace_chars())
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def strip_line(col: Column) -> Column:
    """Remove surrounding white space and one leading byte-order mark."""
    ws = regex_class(whitespace_chars())
    return F.regexp_replace(col, f"^{ws}*\\x{{FEFF}}?{ws}*|{ws}+$", "")


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of every script by their ASCII digits."""
    src, dst = non_ascii_digits()
    return F.translate(col, src, dst)

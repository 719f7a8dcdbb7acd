"""Lenient parsing of text fields from raw feeds: a value that does not fit gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-mm-dd, optionally followed by a time part after a space or a 'T'.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([T ].*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Date from ``yyyy-mm-dd`` text with an optional time part; anything else (including
    impossible dates such as 2025-02-30) is null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PREFIX), F.substring(c, 1, 10).try_cast("date"))


# A plain number: optional sign, digits with an optional decimal point, optional exponent, and
# optional surrounding blanks. Words such as NaN or Infinity, thousands separators and decimal
# commas do not match.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_double(c) -> Column:
    """Plain decimal number with a point; '1,250.00', '12,50' or 'NaN' give null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def to_long(c) -> Column:
    """Whole number; text that is not one gives null."""
    return _col(c).cast("string").try_cast("bigint")


def to_truncated_int(c, type_name: str = "int") -> Column:
    """Any plain number, truncated toward zero (' 3' is 3, '2.7' is 2, 'tres' is null)."""
    return to_double(c).try_cast(type_name)

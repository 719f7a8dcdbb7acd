"""Text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_case(c) -> Column:
    """Trim, then upper-case the first letter of each word and lower-case the rest; accents kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.trim(c))

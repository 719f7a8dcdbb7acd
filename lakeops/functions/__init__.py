"""Column expressions shared by the operators. All are built-in Spark expressions (JVM side)."""

from lakeops.functions.numeric import (
    clamp,
    cents,
    from_cents,
    half_up,
    pct,
    try_ratio,
)
from lakeops.functions.parsing import (
    parse_iso_date,
    to_double,
    to_long,
    to_truncated_int,
)
from lakeops.functions.text import strip_blanks, title_case
from lakeops.functions.timefns import (
    epoch_seconds,
    in_window,
    iso_weekday,
    seconds_between,
    utc_date,
    utc_hour,
    weekday_abbrev,
)

__all__ = [
    "clamp",
    "cents",
    "from_cents",
    "half_up",
    "pct",
    "try_ratio",
    "parse_iso_date",
    "to_double",
    "to_long",
    "to_truncated_int",
    "strip_blanks",
    "title_case",
    "epoch_seconds",
    "in_window",
    "iso_weekday",
    "seconds_between",
    "utc_date",
    "utc_hour",
    "weekday_abbrev",
]

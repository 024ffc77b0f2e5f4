"""Column expressions and the constants of the cleaning and labelling rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administrative and non-product stock codes dropped by the cleaning stage
# (exact, case-sensitive match after trimming).
ADMIN_CODES = ("POST", "C2", "M", "BANK CHARGES", "TEST001", "TEST002",
               "PADS", "ADJUST", "D", "ADJUST2", "SP1002")

# Whole-value description texts that mean "no description".
MISSING_DESCRIPTIONS = ("nan", "NaN")

# A standard product code: five ASCII digits, then any number of ASCII letters.
STANDARD_CODE_PATTERN = r"^[0-9]{5}[A-Za-z]*$"

# The feature snapshot lies this many days before the last clean line.
HOLDOUT_DAYS = 269

# Recency filled in for customers with no return before the snapshot.
MISSING_RECENCY_DAYS = 270

# Default cadence policy: segment -> (median days between purchases, label window days).
DEFAULT_CADENCE = {0: (26.9, 139), 1: (32.0, 158), 2: (48.9, 269)}
# Used for any segment the policy does not list.
FALLBACK_MEDIAN_DAYS = 32.0
FALLBACK_WINDOW_DAYS = 160

# Leading or trailing white space: any Unicode space (tabs included) plus the
# ASCII separator characters that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping letter case."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def null_if_nan(col: Column | str) -> Column:
    """Floating NaN becomes SQL NULL (NaN means "missing" in spreadsheet exports)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end`` (not midnights crossed)."""
    return F.timestamp_diff("DAY", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days as a fraction, at microsecond resolution."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                              F.col(end) if isinstance(end, str) else end)
    return micros.cast("double") / F.lit(86_400_000_000.0)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

"""Column expressions and rule constants shared by the operators."""

from churnwise.functions.columns import (
    ADMIN_CODES,
    DEFAULT_CADENCE,
    FALLBACK_MEDIAN_DAYS,
    FALLBACK_WINDOW_DAYS,
    HOLDOUT_DAYS,
    MISSING_DESCRIPTIONS,
    MISSING_RECENCY_DAYS,
    STANDARD_CODE_PATTERN,
    fractional_days,
    ntz_literal,
    null_if_nan,
    strip_whitespace,
    whole_days,
)

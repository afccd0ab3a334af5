"""Column expressions shared by the operators."""

from dugout.functions.checks import diff_columns, equal_flag, zero_flag
from dugout.functions.dates import (
    auditable_season_bounds,
    parse_short_date_strict,
    short_date_is_readable,
    strip_quotes,
    to_day,
    try_parse_short_date,
)

__all__ = [
    "auditable_season_bounds",
    "diff_columns",
    "equal_flag",
    "parse_short_date_strict",
    "short_date_is_readable",
    "strip_quotes",
    "to_day",
    "try_parse_short_date",
    "zero_flag",
]

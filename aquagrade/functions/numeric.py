"""Numeric and date expression helpers."""

from collections.abc import Iterable

from aquagrade.functions.literals import double

# Results below this magnitude are treated as floating-point error and reported as 0.
ZERO_TOLERANCE = 1e-12
SECONDS_PER_DAY = 86_400


def total(terms: Iterable[str]) -> str:
    """Sum the terms, returning 0 if there are none."""
    return f"({' + '.join(terms) or 0})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def zero_if_negligible(value: str, tolerance: float = ZERO_TOLERANCE) -> str:
    """Replace values whose magnitude is below `tolerance` with exactly 0."""
    return f"IF(abs({value}) < {double(tolerance)}, 0D, {value})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"

"""Billing months: `yyyy-MM` text outside, first-of-month dates inside.

Months are also accepted unpadded (`2025-6`). Text that is not a month parses
to NULL, so callers decide whether that is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])(?![\s\S])"  # `$` would let a trailing line break pass


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_date(c: Column | str) -> Column:
    """First day of the month written as `yyyy-M` or `yyyy-MM`; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(MONTH_PATTERN), F.try_to_date(c, "yyyy-M"))


def month_index(c: Column | str) -> Column:
    """Months since year 0 of a month text or date, for whole-month arithmetic."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Signed whole-month difference `later - earlier` of two dates."""
    return (month_index(later) - month_index(earlier)).cast("int")


def month_text(c: Column | str) -> Column:
    """A date written back as `yyyy-MM`."""
    return F.date_format(_col(c), "yyyy-MM")


def month_literal(month: str) -> Column:
    """A caller's billing month as a date literal; rejects text that is not a month."""
    import re

    if not isinstance(month, str) or not re.match(MONTH_PATTERN, month):
        raise ValueError(f"not a billing month (yyyy-MM): {month!r}")
    year, mon = month.split("-")
    return F.make_date(F.lit(int(year)), F.lit(int(mon)), F.lit(1))


def normalize_month(month: str) -> str:
    """`2025-6` -> `2025-06`; raises on text that is not a month."""
    import re

    if not isinstance(month, str) or not re.match(MONTH_PATTERN, month):
        raise ValueError(f"not a billing month (yyyy-MM): {month!r}")
    year, mon = month.split("-")
    return f"{int(year):04d}-{int(mon):02d}"


def shift_month(month: str, months: int) -> str:
    """The month `months` after `month` (negative goes back)."""
    year, mon = normalize_month(month).split("-")
    idx = int(year) * 12 + int(mon) - 1 + months
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"

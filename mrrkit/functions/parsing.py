"""Strict parsing of raw export text, plus small date and text helpers.

Cleaning must fail on a value it cannot type rather than drop or null it, so a
broken export stops the build instead of silently losing revenue. The checks
are built-in expressions (``try_cast`` with ``raise_error``), so they hold
whatever the session's ANSI setting is and stay inside code generation.

ISO dates are parsed with Spark's fast date cast and accepted only when the
date prints back as exactly the input text, which rejects every spelling but
``yyyy-MM-dd`` (no padding, no single-digit months, no time part) at a
fraction of the cost of a pattern-based parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _fail(what: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot read {what}: '"), raw, F.lit("'")))


def _iso_date(raw: Column) -> Column:
    """The date of ISO ``yyyy-MM-dd`` text; null for any other text."""
    parsed = raw.try_cast("date")
    return F.when(parsed.cast("string") == raw, parsed)


def strict_date(raw: Column, what: str = "date") -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; null stays null; anything else fails the job."""
    return F.when(raw.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(_iso_date(raw), _fail(what, raw).cast("date"))
    )


#: Spark's own cast also takes ``12d``, ``NaN`` and the like.
_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def strict_cast(raw: Column, to: str, what: str = "value") -> Column:
    """Cast plain decimal text to ``to``; null stays null; any other text fails the job."""
    number = F.when(raw.rlike(_PLAIN_NUMBER), raw.try_cast(to))
    return F.when(raw.isNull(), F.lit(None).cast(to)).otherwise(F.coalesce(number, _fail(what, raw).cast(to)))


def unreadable_date(raw: Column) -> Column:
    """Whether :func:`strict_date` would fail on the text; never null."""
    return raw.isNotNull() & _iso_date(raw).isNull()


def unreadable_number(raw: Column, to: str) -> Column:
    """Whether :func:`strict_cast` to ``to`` would fail on the text; never null."""
    return raw.isNotNull() & F.when(raw.rlike(_PLAIN_NUMBER), raw.try_cast(to)).isNull()


def lenient_date(raw: Column) -> Column:
    """ISO date text as a date, null when unreadable (for profiling, never for cleaning)."""
    return _iso_date(raw)


def null_if_sentinel(raw: Column, sentinel: str = "NULL") -> Column:
    """Null where the text is exactly the sentinel, else the text."""
    return F.when(raw == F.lit(sentinel), F.lit(None).cast("string")).otherwise(raw)


def trim_spaces(raw: Column) -> Column:
    """Remove leading and trailing space characters (only U+0020, not tabs)."""
    return F.trim(raw)


def strip_trailing_commas(raw: Column) -> Column:
    """Remove the run of commas at the very end of the text."""
    return F.regexp_replace(raw, ",+$", "")


def first_of_month(d: Column) -> Column:
    """The first day of the date's month, as a date."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """Months since year 0: ``12 * year + month``. Differences give calendar months."""
    return F.year(d) * 12 + F.month(d)

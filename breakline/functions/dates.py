"""Business-day text to dates.

Exports carry the business day as text.  Only the zero-padded
``yyyy-MM-dd`` form of a real calendar date reaches the clean layer; a looser
reading (month and day without leading zeros) is offered for audits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LOOSE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_day(c) -> Column:
    """Date of a zero-padded ``yyyy-MM-dd`` text; null for anything else.

    Padded text, other separators, unpadded parts and impossible dates such
    as ``2025-02-30`` give null, never an error.
    """
    c = _col(c)
    return F.when(c.rlike(EXACT_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_exact_form(c) -> Column:
    """Whether text has the zero-padded ``yyyy-MM-dd`` shape (not yet a valid date).

    Cheaper than :func:`exact_day`; rows can be filtered and grouped by the
    text and the date parsed once per group afterwards, since the exact form
    maps one text to one date.
    """
    return _col(c).rlike(EXACT_PATTERN)


def text_to_day(c) -> Column:
    """Date of exact-form text; null for impossible dates such as 2025-02-30."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def loose_day(c) -> Column:
    """Date of a year-month-day text with ``-`` separators.

    Month and day may lack their leading zero (``2025-11-3``).  Surrounding
    spaces, ``/`` separators, impossible dates and nulls give null.
    """
    c = _col(c)
    return F.when(c.rlike(LOOSE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def date_form(c) -> Column:
    """Classify business-day text as 'exact', 'loose', 'null' or 'bad'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(exact_day(c).isNotNull(), F.lit("exact"))
        .when(loose_day(c).isNotNull(), F.lit("loose"))
        .otherwise(F.lit("bad"))
    )


def day_text(c) -> Column:
    """``yyyy-MM-dd`` text of a date column."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def relative_day(as_of, days: int = 1) -> Column:
    """``as_of`` minus ``days`` as ``yyyy-MM-dd`` text (yesterday by default).

    ``as_of`` is a date column or ``yyyy-MM-dd`` text; ``None`` means today.
    """
    if as_of is None:
        base = F.current_date()
    elif isinstance(as_of, str):
        base = F.to_date(F.lit(as_of), "yyyy-MM-dd")
    else:
        base = as_of
    return day_text(F.date_sub(base, days))


def date_sequence(start, end) -> Column:
    """Every day of the inclusive range, or an empty array when reversed."""
    start, end = _col(start), _col(end)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def month_text(c) -> Column:
    """``yyyy-MM`` text of a date column."""
    return F.date_format(_col(c), "yyyy-MM")

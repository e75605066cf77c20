"""Missing-value labels in the descriptive damage columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breakline import vocab


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_label(c, fill_null: bool = False, label: str = vocab.MISSING_LABEL) -> Column:
    """Replace the exact text 'NaN' with the missing label.

    'nan', ' NaN' and other text stay as they are.  With ``fill_null`` a null
    is labelled too.
    """
    c = _col(c)
    cond = c == vocab.NAN_TEXT
    if fill_null:
        cond = c.isNull() | cond
    return F.when(cond, F.lit(label)).otherwise(c)


def missing_form(c) -> Column:
    """Which form of missing a value takes.

    'null', 'nan_text' (exactly 'NaN'), 'other_nan' ('nan' in another case),
    'labelled' (already the missing label) or 'present'.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == vocab.NAN_TEXT, F.lit("nan_text"))
        .when(F.lower(c) == "nan", F.lit("other_nan"))
        .when(c == vocab.MISSING_LABEL, F.lit("labelled"))
        .otherwise(F.lit("present"))
    )

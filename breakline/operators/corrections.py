"""Rows as the latest export states them, and rates restated from them.

Correction files repeat earlier rows with new values, and some files are
loaded twice.  Keeping only the latest version of each row removes both.
The latest version is an aggregate, so repeats combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.operators.summary import CENTER_KEYS


def latest_version(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by the columns of ``order``, in turn.

    Nulls are lowest and text compares by code point.  Only the columns of
    ``keys`` and ``order`` are returned.
    """
    others = [c for c in order if c not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("latest")).select(*keys, "latest.*")


def latest_reports(damage: DataFrame) -> DataFrame:
    """Each damage report as its latest export states it."""
    order = ["exported_at", "source_file", "biz_date", "province", "center", "report_center", "bagged"]
    return latest_version(damage, ["report_id"], order)


def latest_volumes(volume: DataFrame) -> DataFrame:
    """Each day, province and route's volume as its latest export states it."""
    return latest_version(volume, ["biz_date", "province", "route"], ["exported_at", "volume_id", "volume"])


def restated(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Center rates beside the corrected ones; a side without the row is null."""
    measures = ["damaged", "volume", "rate"]
    renamed = corrected.select(*CENTER_KEYS, *(F.col(c).alias(f"corrected_{c}") for c in measures))
    both = published.select(*CENTER_KEYS, *measures).unionByName(renamed, allowMissingColumns=True)
    # At most one row of each side per key, so any aggregate that skips nulls joins them, null centers too.
    return both.groupBy(*CENTER_KEYS).agg(*(F.max(c).alias(c) for c in both.columns if c not in CENTER_KEYS))

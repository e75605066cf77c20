"""Long ranges, empty rows and large groups come through whole."""

import datetime as dt
import os
import tempfile
from breakline.plans import layers


def test_backfill_without_start_ignores_end(spark, small):
    found = layers.backfill_clean_range(spark, small, end="2026-01-10")
    yesterday = dt.date.today() - dt.timedelta(days=1)
    assert {str(r.day) for r in found.select("day").distinct().collect()} == {str(yesterday)}

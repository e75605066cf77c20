"""Center rates beyond single days: rolling weeks, lasting level shifts, totals by level.

All of these read rate rows that are aggregated already, one per center or
route and day.  So the windows and groups of a center are bounded by the number
of days, however many parcels a center handles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import decimal_ratio, month_text

#: Days in a stretch at least, before a shift counts as lasting.
STRETCH_DAYS = 7
#: Levels of the totals, from coarse to fine, by the columns that each adds.
LEVELS = {"network": [], "province": ["province"], "center": ["center"], "route": ["route"]}


def rolling_rates(center_rates: DataFrame, days: int = 7) -> DataFrame:
    """Each center's rate over the calendar days that end on each of its days.

    Volume and damage are summed over the window and over provinces, and the
    rate follows from the sums.  ``days`` counts the window's days with rows; a
    missing day adds nothing.  Rows without a center are left out.
    """
    daily = center_rates.where(F.col("center").isNotNull()).groupBy("center", "biz_date")
    daily = daily.agg(F.sum("volume").alias("volume"), F.sum("damaged").alias("damaged"))
    window = Window.partitionBy("center").orderBy(F.unix_date("biz_date")).rangeBetween(1 - days, 0)
    sums = daily.select(
        "center",
        "biz_date",
        F.count(F.lit(1)).over(window).alias("days"),
        F.sum("volume").over(window).alias("volume"),
        F.sum("damaged").over(window).alias("damaged"),
    )
    return sums.withColumn("rate", decimal_ratio("damaged", "volume", 100000))


def rate_totals(route_rates: DataFrame) -> DataFrame:
    """Monthly volume, damage and rate of the network and of each province, center and route.

    Every row belongs to one total per level.  Names finer than the level are
    null, and so is an unknown center at its own level; ``level`` tells them apart.
    Rates follow from the sums; damage without volume counts.
    """
    names = ["province", "center", "route"]
    sums = [F.sum(c).alias(c) for c in ("volume", "damaged", "loose")]
    # One row per route and month, so the four levels multiply little.
    monthly = route_rates.groupBy(month_text("biz_date").alias("month"), *names).agg(*sums)
    sets = [["month", *names[:n]] for n in range(len(names) + 1)]
    # The grouping number has a bit for every name that a level leaves out.
    level = F.element_at(F.array(*map(F.lit, reversed(LEVELS))), F.bit_count(F.grouping_id()).cast("int") + 1)
    totals = monthly.groupingSets(sets, "month", *names).agg(level.alias("level"), *sums)
    return totals.select("month", "level", *names, "volume", "damaged", "loose", decimal_ratio("damaged", "volume", 100000).alias("rate"))


def cuts_of(values: np.ndarray, least: int = STRETCH_DAYS) -> list[int]:
    """Where to cut a series so that its stretches are flat for the fewest cuts.

    The cost is the squared distance of all values from their stretch's mean, plus
    ``3 * ln(n) * v`` per cut, where ``v`` is the daily noise: half the mean squared
    step.  Equal costs go to fewer cuts, then to the earlier first difference.
    """
    n = len(values)
    if n < 2 * least:
        return []
    penalty = 3 * np.log(n) * (np.diff(values) ** 2).mean() / 2
    off = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (off, off**2))
    tie = 1e-12 * squares[-1] + 1e-20 * (values**2).sum()
    best, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = -penalty
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + spread + penalty
        near = np.flatnonzero(costs <= costs.min() + tie)
        cuts[end] = min((cuts[i] + ((i,) if i else ()) for i in near.tolist()), key=lambda c: (len(c), c))
        best[end] = costs[near].min()
    return list(cuts[n])


def rate_shifts(center_rates: DataFrame) -> DataFrame:
    """Stretches of days on which a center's rate kept one level.

    A center's value on a day is the mean of its rates, whatever the province.
    ``shift`` is the difference from the stretch before, null for the first.
    Rows without a center or a rate are left out.
    """
    rated = center_rates.where(F.col("center").isNotNull() & F.col("rate").isNotNull())
    daily = rated.groupBy("center", "biz_date").agg(F.avg(F.col("rate").cast("double")).alias("rate"))

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("biz_date")
        rates = days["rate"].to_numpy()
        starts = [0, *cuts_of(rates)]
        ends = [*starts[1:], len(rates)]
        means = pd.Series([rates[a:b].mean() for a, b in zip(starts, ends)])
        dates = days["biz_date"].to_numpy()
        return pd.DataFrame({
            "center": days["center"].iloc[0],
            "first_day": dates[starts],
            "last_day": dates[[b - 1 for b in ends]],
            "days": np.subtract(ends, starts),
            "mean_rate": means,
            "shift": means.diff(),
        })

    found = daily.groupBy("center").applyInPandas(
        stretches, "center string, first_day date, last_day date, days bigint, mean_rate double, shift double"
    )
    return found.withColumn("shift", F.nullif("shift", F.lit(float("nan"))))

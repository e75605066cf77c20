"""Rolling rates, totals, distinct parcels, level shifts and near names against plain versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from breakline.functions import exact_day, normalize_waybill
from breakline.operators import near_names, trends
from breakline.plans import trends as jobs
from breakline.plans import trends_sql
from breakline.sources import tables
from tests.conftest import assert_same, duck

CASES = [
    (jobs.rolling_center_rates, trends_sql.ROLLING_CENTER_RATES_SQL),
    (jobs.rate_totals_by_level, trends_sql.RATE_TOTALS_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))


def test_missing_days_shorten_the_window(spark):
    rows = [("A", "P", "2026-03-01", 100, 1), ("A", "P", "2026-03-02", None, 2), ("A", "Q", "2026-03-02", 300, 4), ("A", "P", "2026-03-08", 50, 8)]
    table = spark.createDataFrame(rows, "center string, province string, d string, volume long, damaged long")
    found = trends.rolling_rates(table.selectExpr("*", "cast(d as date) biz_date")).orderBy("biz_date").collect()
    assert [(r["biz_date"].day, r["days"], r["volume"], r["damaged"], float(r["rate"])) for r in found] == [
        (1, 1, 100, 1, 1000), (2, 2, 400, 7, 1750), (8, 2, 350, 14, 4000)
    ]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_distinct_waybills_of_any_period(spark, request, scale):
    base = request.getfixturevalue(scale)
    rows = tables.damage_reports(spark, base).select("center", exact_day("biz_date").alias("day"), normalize_waybill("waybill_no").alias("w"))
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows.where("center is not null and day is not null").collect():
        seen[r["center"]][r["day"]] |= {r["w"]} - {None}
    found = jobs.waybills_any_period(spark, base).collect()
    assert {(r["center"], r["biz_date"]) for r in found} == {(c, d) for c, days in seen.items() for d in days}
    for r in found:
        for n in (7, 30):
            last = [r["biz_date"] - dt.timedelta(days=i) for i in range(n)]
            exact = len(set().union(*(seen[r["center"]].get(d, set()) for d in last)))
            assert abs(r[f"waybills_{n}d"] - exact) <= max(1, 0.05 * exact)


def cuts_plain(values, least):
    """The cheapest of all ways to cut."""
    n, steps = len(values), np.diff(values)
    price = 3 * np.log(n) * (steps**2).mean() / 2
    options = []
    for count in range(n // least):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= least:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges))
                options.append((round(cost + count * price, 9), count, cuts))
    return list(min(options)[2])


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    found = 0
    for _ in range(60):
        n = rng.integers(6, 13)
        values = rng.normal(size=n).round(1) + rng.integers(0, 12) * (np.arange(n) >= rng.integers(2, n))
        cuts = trends.cuts_of(values, least=3)
        assert cuts == cuts_plain(values, 3)
        found += bool(cuts)
    assert 5 < found < 60
    assert trends.cuts_of(np.full(90, 0.1)) == [] and trends.cuts_of(np.arange(13.0)) == []


def test_planted_shifts_are_found_and_steady_series_left_alone(spark):
    rng = random.Random(8)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(60) if i % 11]
    rows = [(c, "P", d, 100 + rng.gauss(0, 5) + (80 if c == "moved" and d.month >= 2 else 0)) for d in days for c in ("moved", "steady")]
    rows += [("moved", "Q", days[0], 100.0), (None, "P", days[0], 5.0), ("few", "P", days[0], None), ("one", "P", days[0], 7.0)]
    table = spark.createDataFrame(rows, "center string, province string, biz_date date, rate double")
    found = {(r["center"], r["first_day"]): r for r in trends.rate_shifts(table).collect()}
    first_moved = min(d for d in days if d.month >= 2)
    assert set(found) == {("moved", days[0]), ("moved", first_moved), ("steady", days[0]), ("one", days[0])}
    moved = found["moved", first_moved]
    assert 70 < moved["shift"] < 90 and moved["last_day"] == days[-1] and moved["days"] == sum(d.month >= 2 for d in days)
    assert found["one", days[0]]["shift"] is None and found["one", days[0]]["mean_rate"] == 7


def edits_plain(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_are_all_found(spark):
    rng = random.Random(6)
    names = ["", "a", "青", "😀b", *("".join(rng.choices("ab青云-", k=rng.randint(1, 7))) for _ in range(120))]
    others = [*names[:20], *("".join(rng.choices("ab青云-", k=rng.randint(1, 8))) for _ in range(120))]
    frames = [spark.createDataFrame([(n,) for n in x], f"{c} string") for x, c in ((names, "name"), (others, "other"))]
    want = {(a, b, edits_plain(a, b)) for a in names for b in others if edits_plain(a, b) <= 2}
    assert sorted(tuple(r) for r in near_names.near_names(*frames).collect()) == sorted(want)


def test_damage_gets_the_nearest_route_of_its_day_and_province(spark):
    damage = [("d1", "P", "A", "A-青云", 3, 1), ("d1", "P", "B", "B-X", 1, 0), ("d2", "P", "A", "A-青云", 2, 0), ("d1", "P", None, "-青云", 9, 0)]
    volume = [("d1", "P", "A-青青云", 70, 1), ("d1", "P", "A-青云云", 80, 1), ("d1", "Q", "A-青云", 5, 1), ("d1", "P", "B-XYZ1", 6, 1)]
    found = near_names.likely_routes(
        spark.createDataFrame(damage, "biz_date string, province string, center string, route string, damaged long, loose long"),
        spark.createDataFrame(volume, "biz_date string, province string, route string, volume long, rows long"),
    )
    lowest = min("A-青青云", "A-青云云")
    assert [tuple(r) for r in found.collect()] == [("d1", "P", "A", "A-青云", lowest, 1, 70 if lowest == "A-青青云" else 80, 3)]

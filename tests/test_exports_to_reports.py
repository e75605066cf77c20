"""From export files of every format to published reports, values unchanged.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from breakline.functions import normalize_waybill
from breakline.operators import complaints
from breakline.sinks.warehouse import Warehouse

DAMAGE = ["日期", "省区名称", "中心编码", "中心名称", "上报中心名称", "破损程度", "是否装包", "产品类型", "是否换包装"]
VOLUME = ["日期", "省区名称", "中心编码", "中心名称", "目的中心名称", "下车票数"]
LARGE = 2**53 + 1


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))


def _write_csv(path, header, rows, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as f:
        csv.writer(f).writerows([header, *rows])


def _catalog(spark, entries):
    rows = [(n, n.rsplit(".", 1)[1], h, dt.datetime(2026, 1, 1, i)) for i, (n, h) in enumerate(entries)]
    return spark.createDataFrame(rows, "file_name string, file_format string, header array<string>, modified_at timestamp_ntz")


def _damage(day, bagged="否"):
    return [day, "P1", "c1", "A", "B", "轻微", bagged, "标准", "否"]


def test_refresh_counts_written_rows(spark):
    wh = _warehouse(spark)
    one = spark.range(3)
    assert wh.full_refresh("t", one) == 3
    assert wh.full_refresh("t", one.where("id < 0")) == 0
    assert wh.read("t").count() == 0


def test_placeholder_waybills_count_each_report_once(spark):
    orders = [(c, w) for c in range(6) for w in ("0", "1")] + [(9, "1"), (7, None)]
    reports = [(r, w, dt.datetime(2026, 1, 1 + r)) for r in range(5) for w in ("0", "1")] + [(8, "0", dt.datetime(2026, 2, 1))]
    ccr = spark.createDataFrame(orders, "ccr_id bigint, waybill_no string")
    damage = spark.createDataFrame(reports, "report_id bigint, waybill_no string, reported_at timestamp_ntz")
    got = {r["ccr_id"]: r["matched_reports"] for r in complaints.match_damage(ccr, damage).collect()}
    assert got == {**dict.fromkeys(range(6), 6), 9: 5, 7: 0}


def test_waybills_lose_wide_spaces(spark):
    df = spark.createDataFrame([("\u3000ab1\u00a0",)], "w string")
    assert df.select(normalize_waybill("w")).first()[0] == "AB1"

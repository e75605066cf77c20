"""Readers, conforming, bulk load and folder ingest on files the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from breakline.sources import conform

# Made-up export rows for the tests: two damage exports and one volume export.
DAMAGE_HEADER = ["日期", "省区名称", "中心名称", "上报中心名称", "是否装包"]
DAMAGE_ROWS = [
    ["2026-01-01", "P1", "A", "B", "否"],
    ["2026-01-01", "P1", "A", "B", "NaN"],
    ["2026-01-02", "P1", "A", None, "是"],
]


def _csv(path, header, rows):
    import csv

    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_conform_types_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="bl-typed-")
    table = pa.table(
        {
            "i8": pa.array([1, None], pa.int8()),
            "u8": pa.array([255, 0], pa.uint8()),
            "u64": pa.array([2**64 - 1, None], pa.uint64()),
            "f32": pa.array([1.5, float("nan")], pa.float32()),
            "dur": pa.array([5, None], pa.duration("s")),
            "lst": pa.array([["a", None], None], pa.list_(pa.string())),
            "ts": pa.array([dt.datetime(2026, 1, 1, 1, 2, 3, 456789), None], pa.timestamp("us")),
        }
    )
    pq.write_table(table, os.path.join(folder, "t.parquet"))
    schema = conform.file_schema(folder)
    mapping = {c: st for c, _, st in conform.type_mapping(schema)}
    assert mapping == {
        "i8": "smallint", "u8": "smallint", "u64": "decimal(20,0)", "f32": "float",
        "dur": "string", "lst": "array<string>", "ts": "timestamp_ntz",
    }
    df = conform.normalize_missing(conform.conform_types(spark.read.parquet(folder), schema))
    assert [f.dataType.simpleString() for f in df.schema.fields] == list(mapping.values())
    rows = sorted(df.collect(), key=lambda r: r["u8"])
    assert rows[1]["u64"] == 2**64 - 1 and rows[1]["i8"] == 1 and rows[1]["f32"] == 1.5
    assert rows[0]["f32"] is None and rows[1]["ts"] == dt.datetime(2026, 1, 1, 1, 2, 3, 456789)
    as_json = conform.nested_to_json(df).collect()
    assert sorted(r["lst"] or "" for r in as_json) == ["", '["a",null]']


def _catalog(spark, entries):
    return spark.createDataFrame(
        [(n, f, h, dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)) for i, (n, f, h) in enumerate(entries)],
        "file_name string, file_format string, header array<string>, modified_at timestamp_ntz",
    )


def test_jdbc_full_refresh_keeps_table_and_partitioned_read(spark):
    from breakline.sinks.warehouse import jdbc_full_refresh
    from breakline.sources.tables import read_jdbc_table

    # An in-process embedded database: no server or port is opened.
    url = "jdbc:derby:memory:refresh;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    first = spark.createDataFrame([(i, f"r{i}") for i in range(10)], "id int, name string")
    first.write.jdbc(url, "T", mode="overwrite", properties=props)
    second = spark.createDataFrame([(i, f"s{i}") for i in range(100, 120)], "id int, name string")
    jdbc_full_refresh(second, url, "T", props)
    back = read_jdbc_table(spark, url, "T", props, partition_column="id", lower_bound=100, upper_bound=120, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == [(i, f"s{i}") for i in range(100, 120)]

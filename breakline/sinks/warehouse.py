"""Layered warehouse tables and the four ways the layers are written.

Tables are Parquet catalog tables in one database whose location is a shared
folder.  The clean tables are partitioned by the business-day text, so a day
is replaced by overwriting its partition and every read of a few days prunes
the rest.  The writes:

* ``append``       -- raw tables; a rerun stores the rows again.
* ``replace_days`` -- clean tables; the listed days end up holding exactly the
  new rows, a listed day without rows is cleared, other days are untouched.
* ``full_refresh`` -- summaries and rates; all rows replaced, the table's
  columns, order and types kept.
* ``replace``      -- reports; the table is dropped and recreated, so its
  columns may change (one per report day).

Spark's commit protocol makes each write all-or-nothing per job and safe to
retry when executors are lost; files are only removed by Spark's own
overwrite of a table or partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from breakline.sources.conform import exact_cast


class Warehouse:
    """A database of layer tables below ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"breakline_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def count(self, table: str) -> int:
        return self.read(table).count()

    def create(self, table: str, like: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Create ``table`` with the schema of ``like`` if it does not exist.

        Returns True when the table was created.  Partitioned tables replace
        partitions dynamically: an overwrite touches only the days written.
        """
        if self.exists(table):
            return False
        writer = like.limit(0).write.format("parquet").mode("ignore")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.saveAsTable(self.name(table))
        return True

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's column order and types, matched by name.

        A number that the table's type cannot hold exactly fails the write.
        """
        target = self.read(table).schema
        missing = [f.name for f in target.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {table} lack columns {missing}")
        have = {f.name: f.dataType for f in df.schema.fields}
        return df.select(*[exact_cast(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows by column name, creating the table from them if absent."""
        self.create(table, df, partition_by)
        aligned = self._aligned(table, df)
        if partition_by:
            aligned = _clustered(aligned, *partition_by)
        aligned.write.insertInto(self.name(table))

    def replace_days(
        self,
        table: str,
        df: DataFrame,
        days: Iterable[str] | None = None,
        partition: str = "biz_date",
        sort_by: Sequence[str] = (),
    ) -> None:
        """Replace whole days of a day-partitioned table.

        Days present in ``df`` are overwritten with its rows.  Each day in
        ``days`` that has no rows in ``df`` is cleared.  With ``sort_by`` the
        rows of each file are sorted.
        """
        self.create(table, df, [partition])
        aligned = self._aligned(table, df)

        def write(rows: DataFrame) -> None:
            rows = _clustered(rows, partition)
            if sort_by:
                rows = rows.sortWithinPartitions(partition, *sort_by)
            rows.write.insertInto(self.name(table), overwrite=True)

        if days is None:
            write(aligned)
            return
        wanted = sorted({str(d) for d in days})
        # The days actually written are observed during the write itself; the
        # set is bounded by the days requested.
        seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
        write(aligned.observe(seen, F.collect_set(F.col(partition).cast("string")).alias("days")))
        try:
            present = set(seen.get["days"])
        except Py4JJavaError:
            # Spark cuts out a plan that it finds to be empty, and what it observes.
            if not aligned.isEmpty():
                raise
            present = set()
        self.drop_partition(table, partition, *(d for d in wanted if d not in present))

    def drop_partition(self, table: str, partition: str, *values) -> None:
        """Remove the rows of whole partitions; absent ones are ignored."""
        if values:
            parts = ", ".join(f"PARTITION (`{partition}` = '{_quote(str(v))}')" for v in values)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {parts}")

    def full_refresh(self, table: str, df: DataFrame) -> int:
        """Replace all rows, keeping the table's definition (create if absent).

        Returns the number of rows written, counted during the write.
        """
        self.create(table, df)
        written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = self._aligned(table, df).observe(written, F.count(F.lit(1)).alias("rows"))
        counted.write.insertInto(self.name(table), overwrite=True)
        return int(written.get["rows"])

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop and recreate the table from ``df``; its columns may change."""
        df.write.format("parquet").mode("overwrite").saveAsTable(self.name(table))


def jdbc_full_refresh(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace all rows of an external table, keeping its definition.

    The table is truncated rather than dropped, so its columns, types and
    grants stay as they are.
    """
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def _clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of one partition value brought together before a partitioned write.

    A rebalance (not a plain repartition) lets adaptive execution split a
    large day into several tasks, so one hot day never lands in a single task
    while most days still get one file each.
    """
    return df.hint("rebalance", *columns)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")

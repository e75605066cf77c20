"""Reading the raw export tables of a warehouse folder.

A folder holds one Parquet dataset per raw table (``damage_reports``,
``unload_volumes``, ``ccr_records``, ``export_files``).  Reads go through
``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DAMAGE = "damage_reports"
VOLUME = "unload_volumes"
COMPLAINTS = "ccr_records"
EXPORT_FILES = "export_files"

RAW_TABLES = [DAMAGE, VOLUME, COMPLAINTS, EXPORT_FILES]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def damage_reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DAMAGE)


def unload_volumes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, VOLUME)


def ccr_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, COMPLAINTS)


def export_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EXPORT_FILES)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table of an external database.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries run in parallel; without them it is one
    query.  Callers supply the connection options.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)

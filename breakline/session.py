"""Spark session helpers and the shared work folder.

Jobs that cut lineage or stage intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by all
executors.  Only a local session without the setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Text encodings that Spark accepts without a setting.
STANDARD_ENCODINGS = {"US-ASCII", "ISO-8859-1", "UTF-8", "UTF-16BE", "UTF-16LE", "UTF-16", "UTF-32"}


def build_session(app: str = "breakline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_encoding(spark: SparkSession, encoding: str) -> None:
    """Let the session use a text encoding outside Spark's short standard list.

    The setting stays on, because Spark reads files only when a result is asked for.
    """
    if encoding.upper() not in STANDARD_ENCODINGS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Reads that are set up inside list their files in a few tasks.

    By itself Spark starts a task for every path it is given, up to 10,000 of
    them, which takes longer than the listing and fills the driver.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


@contextmanager
def few_state_partitions(spark: SparkSession):
    """Streams that are started inside keep their state in one partition per core, at most.

    Every micro-batch writes a file for every partition of the state, however few
    of its keys changed.  A stream keeps the number it was first started with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a private folder is made and registered; a cluster session without
    the setting is an error, because a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="breakline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs("/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For aggregated results read by more than one branch of a plan: without
    it each branch would repeat the scans and shuffles that produced them.
    The copy is reliable (it survives lost executors), unlike a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

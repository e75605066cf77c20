"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a table; ``run`` writes every result as Parquet below the shared work
folder and reads it back as the next step's ``docs``, so a lost executor costs
at most one step.  ``sf_dir`` is the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm import jobs, mixing, packing, secrets, simhash, spans, toxicity
from breakline.llm.columns import with_row_keys
from breakline.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest id, null last."""
    rows, key = with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(key).alias("row"))
    groups = simhash.near_duplicates(rows.withColumn("place", place), shingle_words=3, radius=3, id_col="place")
    kept = groups.filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts."""
    found = secrets.secrets(F.col("text"), jobs.secret_model(docs))
    masked = docs.withColumn("text", spans.masked(F.col("text"), found))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the drawn texts into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

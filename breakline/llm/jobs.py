"""Corpus jobs over the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm import (
    lexical_search,
    mixing,
    near_vectors,
    packing,
    pii,
    quality,
    secrets,
    sentence_dedup,
    simhash,
    spans,
    suffix_dedup,
    toxicity,
    vector_search,
)
from breakline.llm.columns import bounded_sample

#: Documents on which the secret and personal-data classifiers are fitted.
FIT_DOCS = 20_000
#: Toxicity score from which a document counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=3)


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, never used to fit a classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model fitted on labels that are not held out."""
    known = labels.filter(~_held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(toxicity.labelled_sample(docs, known, "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model fitted on labels not held out.

    ``predicted`` is 1 from a score of 0.3; ``passages`` are the significant
    toxic passages.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity_model(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        "found.passages",
    )


def secret_model(docs: DataFrame) -> secrets.SecretModel | None:
    """A network fitted on findings from a bounded sample of the documents."""
    return secrets.fit_on_findings(secrets.labelled_findings(bounded_sample(docs, FIT_DOCS)))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, digest of the rules' spans, all spans."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secrets(F.col("text"), secret_model(docs)).alias("found"))
    return _span_report(found, secrets.KINDS[:3])


def _span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    ruled = spans.by_rule(F.col("found"))
    return found.select(
        "doc_id",
        *(spans.count_of(ruled, kind).alias(f"n_{kind}") for kind in kinds),
        spans.digest(ruled).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, digest of the rules' spans, all spans."""
    docs = _table(spark, folder, "documents")
    model = pii.fit_span_classifier(bounded_sample(docs, FIT_DOCS))
    found = docs.select("doc_id", pii.personal_data(F.col("text"), model).alias("found"))
    return _span_report(found, pii.KINDS[:4])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it is kept.

    Measures that are not reported are left to the cascade, which computes them
    only for documents that no earlier rule rejects.
    """
    docs = _table(spark, folder, "documents")
    sample = bounded_sample(docs, 1000).select("text", F.lit(0).alias("doc_id"))
    order = quality.rule_order(quality.with_words(sample))
    columns = quality.measures(F.col("text"), F.col("words"))
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.with_words(docs).select("doc_id", "text", "words", *(columns[name].alias(name) for name in reported))
    columns |= {name: F.col(name) for name in reported}
    base_failed = quality.RULES["too_short"](columns) | quality.RULES["repetitive"](columns)
    return found.select(
        "doc_id",
        *reported,
        base_failed.alias("base_failed"),
        quality.rejected_by(columns, order).isNull().alias("kept"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the source weights takes."""
    rows = mixing.words_taken(_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one, by distance."""
    vectors = _table(spark, folder, "embeddings")
    return near_vectors.nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return sentence_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte strings that recur."""
    rows = suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

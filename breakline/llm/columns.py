"""Column handling shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.session import new_work_dir

#: ASCII white space, which separates words (as inside a regex class).
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def id_and_text(docs: DataFrame, id_col: str, text_col: str, as_bytes: bool = False) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text`` (null text: empty).

    Selecting them first keeps other columns, whatever their names, out of the
    operators' way and out of the scan.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), (text.cast("binary") if as_bytes else text).alias("text"))


def type_of(df: DataFrame, column: str) -> str:
    """The column's type in the form that schema strings take."""
    return df.schema[column].dataType.simpleString()


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key of its own for every row, and the name of the key's column.

    The name is one that ``df`` does not use.  The table is written and read
    back, because the keys follow from how a scan is dealt out and would differ
    when it runs again.
    """
    key = "_row"
    while key.lower() in (c.lower() for c in df.columns):
        key += "_"
    keyed = df.withColumn(key, F.monotonically_increasing_id())
    path = f"{new_work_dir(df.sparkSession, 'rows')}/rows"
    keyed.write.parquet(path)
    return df.sparkSession.read.schema(keyed.schema).parquet(path), key


def bounded_sample(docs: DataFrame, max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of about ``max_rows`` documents, to fit a classifier on.

    Ids are taken in the order of their hash, so reruns agree and the choice
    does not depend on how the table is stored.  The id list is bounded by
    ``max_rows``, so it can be sent to every task.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return rows.join(F.broadcast(chosen), "doc_id").select("text")

"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it left and returns documents with the same columns; the last one
returns the packed pieces.  ``run`` applies all stages, writing each result to the session's shared checkpoint folder and
reading it back for the next, so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.llm.jobs import TOXIC_FROM, held_out, read, tokenizer_file
from rally.llm.lines import remove_repeated_lines
from rally.llm.near_duplicates import near_duplicate_groups
from rally.llm.packing import pack_documents
from rally.llm.passages import remove_repeated_passages
from rally.llm.toxicity import fit_toxicity, score_toxicity
from rally.operators.relational import numbered
from rally.session import checkpoint_root, remove_written


ROW = "_row"


def _identified(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``ROW``, in the order of ``doc_id``.

    Usually that is the ``doc_id``.  If any is missing or comes twice, all rows are numbered anew; those without one come last.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    checkpoint_root(docs.sparkSession)
    return numbered(docs, [F.col("doc_id").asc_nulls_last()], ROW).checkpoint()


def _rows(docs: DataFrame) -> DataFrame:
    """Number and text of each document, as the operators take them."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose number is among the ``doc_id`` of ``rows``."""
    return docs.join(rows.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with the text that ``texts`` has for their number, and its length where they state one."""
    columns = [c for c in docs.columns if c != ROW]
    joined = docs.drop("text").join(texts.select(F.col("doc_id").alias(ROW), "text"), ROW)
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType))
    return joined.select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects.

    Each row is judged by its own text, also without a ``doc_id``; null and empty texts stay, and so do all copies of a clean
    row.  An empty table gives an empty one.
    """
    model = fit_toxicity(docs, read(spark, sf_dir, "labels").where(~held_out()))
    docs = _identified(docs)
    return _keep(docs, score_toxicity(_rows(docs), model).where(F.col("score") < TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occurred before; documents stay, even if nothing is left of their text.

    The first occurrence is that with the smallest ``doc_id``.  Rows without one come last, and of rows that are equal one keeps
    its text.  A null text becomes an empty one.  An empty table gives an empty one.
    """
    docs = _identified(docs)
    return _with_text(docs, remove_repeated_lines(_rows(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last, and of equal rows one stays.  Texts without words, null ones included, are copies of each
    other.  An empty table gives an empty one.
    """
    docs = _identified(docs)
    return _keep(docs, near_duplicate_groups(_rows(docs)).where("doc_id = component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of fifty words or more that an earlier document holds.

    Rows without a ``doc_id`` count as the last ones, and of equal rows one keeps its passages.  A null text becomes an empty
    one.  An empty table gives an empty one.
    """
    docs = _identified(docs)
    return _with_text(docs, remove_repeated_passages(_rows(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences.

    Every row is packed, also copies and rows without a ``doc_id``; a null or empty text is its end mark alone.  An empty table gives
    no pieces.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    What a stage wrote is removed once the next one has used it; only the last result stays.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_written(spark, f"{folder}/{number - 1}")
    return docs

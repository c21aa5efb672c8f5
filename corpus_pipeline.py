"""From a table of documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, which is
stored as Parquet and read again as the next stage's documents. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import fresh_work_path
from tillsight.llm import jobs, line_frequency, near_copies, packing, repeated_passages, toxicity
from tillsight.llm.texts import read_documents


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a stage has changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose score stays below the limit for toxic texts."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(docs, spark, data_dir))
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their source repeats everywhere."""
    return _with_length(line_frequency.apply_line_frequency_rules(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with repeated passages left only where they occur first."""
    return _with_length(repeated_passages.drop_repeated_passages(docs).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs.select("doc_id", "text"), jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is stored in the shared folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = fresh_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and covers the whole table. Tokenizer files
are looked up in the folder that the environment variable ``TOKENIZER_DIR``
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    aligned_pieces,
    license_scan,
    line_frequency,
    near_copies,
    packing,
    repeated_passages,
    token_alignment,
    toxicity,
    vector_search,
    window_packing,
    word_pieces,
)
from tillsight.llm.texts import read_documents
from tillsight.sources.tables import read_table

#: Documents with this score or more count as toxic.
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row's label is kept back from training, to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model from the texts of ``docs`` and the labels that aren't held out."""
    return toxicity.train_on(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, spark, data_dir))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the rules on words and frequent lines."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_frequency.line_frequency_verdicts(docs).drop("source", "frequent")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return aligned_pieces.encoding_digests(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, each repeated passage left only where it occurs first."""
    return repeated_passages.drop_repeated_passages(read_documents(spark, data_dir))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(read_documents(spark, data_dir))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each document in greedy word pieces."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return word_pieces.count_word_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens: where each piece lies."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def windowed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, packed on the fly."""
    docs = read_documents(spark, data_dir)
    return window_packing.pack_into_windows(docs, tokenizer_file("word_bpe_49k.json"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(read_documents(spark, data_dir), *files)

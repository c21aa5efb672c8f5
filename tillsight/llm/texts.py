"""Small helpers that the text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import shared_dir
from tillsight.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_values(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, with null read as the empty text."""
    return ["" if text is None else text for text in column.to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Plans that use an expensive column twice read the stored rows, and a lost
    executor costs a re-read instead of the work before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def document_key(id_column: str, text_column: str):
    """A value that tells documents apart even where ids repeat or are null.

    Rows equal in id and text share the key; they are the same document.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(F.lit(1), text).alias("text_hash"), F.length(text).alias("length")
    )


def list_column(values, lengths, value_type: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each row's list."""
    offsets = [0]
    for n in lengths:
        offsets.append(offsets[-1] + n)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, value_type))

"""The stored cleaned sales table that report jobs read.

The ingest step cleans ``txns`` and writes the result as Parquet; report jobs
then read that table by path and scan only the columns they need. The table
is written anew only when an input file was added, removed or replaced, so
reports clean the input once, those of later applications included.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import __version__
from tillsight.config import lasting_path
from tillsight.operators.cleaning import clean_sales
from tillsight.sources.store import read_sales, write_sales
from tillsight.sources.tables import read_txns, table_path


# Jobs started from several threads of one application share the stored
# table; only one of them checks and rewrites it at a time.
_STORE_LOCK = threading.Lock()


def _signature(spark: SparkSession, path: str) -> str:
    """A name for the present state of the files under ``path``: their paths, sizes and times, and the library version.

    Only file properties are read, and their digests are combined by the executors.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files.agg(F.count(F.lit(1)), F.sum(digest), F.sum("length")).first()
    return hashlib.sha256(f"{__version__} {path} {tuple(state)}".encode()).hexdigest()[:32]


def store_clean_sales(clean: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the cleaned rows as Parquet and return the stored table."""
    write_sales(clean, path, mode="overwrite")
    return read_sales(clean.sparkSession, path, schema=clean.schema)


def stored_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales table of ``data_dir``, stored as Parquet and read back by path."""
    signature = _signature(spark, table_path(data_dir, "txns"))
    marker = lasting_path(spark, "clean_sales", "written", signature)
    with _STORE_LOCK:
        try:
            current = spark.read.text(marker).first()
        except AnalysisException:
            current = None
        if current is None:
            # a new folder each time, so that no table is replaced while an earlier result still reads it
            table = lasting_path(spark, "clean_sales", f"{signature}-{uuid.uuid4().hex[:8]}")
            write_sales(clean_sales(read_txns(spark, data_dir)), table, mode="overwrite")
            spark.createDataFrame([(table,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
            current = (table,)
        return spark.read.parquet(current[0])

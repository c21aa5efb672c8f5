"""The stored cleaned sales table.

The ingest job writes the cleaned sales rows as Parquet; the report jobs read
that table back by path, so every report scans only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import utc_month


def write_sales(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write sales rows as unpartitioned Parquet; ``overwrite`` replaces the folder."""
    df.write.mode(mode).parquet(path)


def read_sales(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored sales table back by path."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def with_sale_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append ``month``: the UTC ``yyyy-MM`` of the parsed sale time, null if unknown."""
    return df.withColumn("month", utc_month(ts))


def write_sales_by_month(df: DataFrame, path: str) -> None:
    """Write cleaned sales partitioned by sale month, replacing earlier contents.

    Rows are rebalanced by month before the write: adaptive execution splits a
    busy month over several tasks and merges quiet ones, so each month gets a
    few well-sized files. A read that filters on ``month`` touches only those
    folders. Rows whose sale time is unknown land in the default (null)
    partition.
    """
    staged = with_sale_month(df) if "month" not in df.columns else df
    (
        staged.hint("rebalance", "month")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def read_sales_by_month(spark: SparkSession, path: str, schema: T.StructType, months=None) -> DataFrame:
    """Read the month-partitioned table; ``months`` limits the read to those partitions.

    ``schema`` must include ``month`` as a string so partition values are not
    re-typed on read.
    """
    df = spark.read.schema(schema).parquet(path)
    if months is not None:
        df = df.filter(F.col("month").isin(list(months)))
    return df


def write_sales_by_customer(df: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Store sales rows as ``table`` in ``buckets`` buckets of ``customer_id``, replacing its earlier contents.

    Totals per customer then read each bucket in place, without a shuffle. Rows
    are rebalanced by customer before the write, which keeps files few; adaptive
    execution splits the part of a very busy account over several tasks, each
    of which adds a file to that account's bucket.
    """
    (
        df.hint("rebalance", buckets, "customer_id")
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, "customer_id")
        .saveAsTable(table)
    )

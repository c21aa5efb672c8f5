"""Reading the input tables.

A data folder holds one Parquet table per name (``txns.parquet``,
``export_lines.parquet``, ``shoppers.parquet``, ``products.parquet``). The
readers return lazy DataFrames; Catalyst prunes the columns and pushes filters
into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale rows from the nightly exports, one row per exported line."""
    return read_table(spark, data_dir, "txns")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports of older tills: (file_name, line_no, line)."""
    return read_table(spark, data_dir, "export_lines")


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty registry: customer_id, home_region, signed_up_at, tier."""
    return read_table(spark, data_dir, "shoppers")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product catalog: product_id, category, product_name, list_price, launched_on, active."""
    return read_table(spark, data_dir, "products")

"""Jobs that clean, store, deduplicate or quarantine whole sale tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import fresh_work_path, set_aside
from tillsight.operators import cleaning, dedup
from tillsight.operators.trusted_sales import trusted_sales
from tillsight.plans.ingest import cleaned_lines
from tillsight.plans.stored import store_clean_sales, stored_clean_sales
from tillsight.schema import SALE_COLUMNS
from tillsight.sources.store import read_sales, read_sales_by_month, write_sales, write_sales_by_customer, write_sales_by_month
from tillsight.sources.tables import read_export_lines, read_products, read_shoppers, read_txns


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(read_txns(spark, data_dir))


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_txns(spark, data_dir))


def parse_sale_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_timestamp(read_txns(spark, data_dir))


def add_total_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_total_amount(read_txns(spark, data_dir))


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_txns(spark, data_dir))


def store_clean_sales_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned rows to ``target`` (replacing it) and return the table read back."""
    target = target or fresh_work_path(spark, "clean_sales")
    return store_clean_sales(cleaning.clean_sales(read_txns(spark, data_dir)), target)


def store_clean_sales_by_month_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned rows partitioned by sale month and return every row read back."""
    target = target or fresh_work_path(spark, "clean_sales_by_month")
    clean = cleaning.clean_sales(read_txns(spark, data_dir))
    write_sales_by_month(clean, target)
    schema = T.StructType(list(clean.schema.fields) + [T.StructField("month", T.StringType())])
    return read_sales_by_month(spark, target, schema)


def store_clean_sales_bucketed_job(
    spark: SparkSession, data_dir: str, table: str = "clean_sales_by_customer", target: str | None = None
) -> DataFrame:
    """Store the cleaned rows bucketed by customer as ``table`` and return every row of it."""
    target = target or fresh_work_path(spark, "clean_sales_by_customer")
    write_sales_by_customer(cleaning.clean_sales(read_txns(spark, data_dir)), table, target)
    return spark.table(table)


def recover_sale_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recover_sale_times(read_txns(spark, data_dir))


def store_trusted_sales_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the table of trusted sales from both kinds of export, replace ``target`` by it and read it back.

    The typed exports come from the stored cleaned table; the lines of the older
    tills are parsed once, for labels and rows alike.
    """
    target = target or fresh_work_path(spark, "trusted_sales")
    typed = stored_clean_sales(spark, data_dir).select(*SALE_COLUMNS, "total_amount", F.col("export_file").alias("source_file"))
    lines = set_aside(cleaned_lines(read_export_lines(spark, data_dir)), "cleaned_lines")
    trusted = trusted_sales(typed.unionByName(lines), read_products(spark, data_dir), read_shoppers(spark, data_dir))
    write_sales(trusted, target)
    return read_sales(spark, target, schema=trusted.schema)


def quarantine_bad_sales_job(
    spark: SparkSession, data_dir: str, quarantine: str | None = None, good: str | None = None
) -> DataFrame:
    """Write rows with a reason to the quarantine table and the good rows to the
    cleaned table; return the quarantine table read back."""
    quarantine = quarantine or fresh_work_path(spark, "quarantine")
    good = good or fresh_work_path(spark, "clean_sales")
    txns = read_txns(spark, data_dir)
    cleaning.quarantined_rows(txns).write.mode("overwrite").parquet(quarantine)
    cleaning.good_rows(txns).write.mode("overwrite").parquet(good)
    return spark.read.parquet(quarantine)


def dedup_exact_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_exact_rows(read_txns(spark, data_dir))


def dedup_reexported_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_reexported_sales(read_txns(spark, data_dir))


def latest_sale_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_sale_versions(read_txns(spark, data_dir))


def repeated_transaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.repeated_transaction_report(read_txns(spark, data_dir))

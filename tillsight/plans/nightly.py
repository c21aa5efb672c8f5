"""The nightly batch: ingest the day's exports, then refresh every stored report.

1. Ingest: the typed exports (``txns``) and the CSV exports of the older
   tills (``export_lines``) are cleaned and written together as the cleaned
   sales table, replacing the previous one. Each row keeps the export file it
   came from in ``source_file``.
2. Reports: every report is computed from the stored cleaned table and
   written as its own Parquet table, replacing the previous version.

The job returns one row per stored table with its name, path and row count,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import fresh_work_path
from tillsight.operators import customers, payments, revenue, sql_reports
from tillsight.operators.cleaning import clean_sales
from tillsight.plans.ingest import cleaned_lines
from tillsight.schema import SALE_COLUMNS
from tillsight.sources.store import read_sales, write_sales
from tillsight.sources.tables import read_export_lines, read_txns

REPORTS = {
    "revenue_by_category": revenue.revenue_by_category,
    "top_customers": customers.top_customers,
    "top_payment_modes": payments.top_payment_modes,
    "daily_revenue_trend": revenue.daily_revenue_trend,
    "customer_segments": customers.customer_segments,
    "segment_summary": lambda s: customers.segment_summary(customers.customer_segments(s)),
    "monthly_revenue": revenue.monthly_revenue,
    "average_order_value": revenue.average_order_value,
    "most_sold_category": revenue.most_sold_category,
    "sql_sales_reports": sql_reports.sql_sales_reports,
}


def cleaned_exports(txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Both export kinds cleaned into one table: nine sale columns, total_amount, source_file."""
    typed = clean_sales(txns).select(*SALE_COLUMNS, "total_amount", F.col("export_file").alias("source_file"))
    return typed.unionByName(cleaned_lines(lines))


def nightly_sales_batch(spark: SparkSession, txns: DataFrame, lines: DataFrame, warehouse: str) -> DataFrame:
    clean_path = f"{warehouse}/clean_sales"
    write_sales(cleaned_exports(txns, lines), clean_path, mode="overwrite")
    sales = read_sales(spark, clean_path)
    stored = [("clean_sales", clean_path)]
    for name, report in REPORTS.items():
        path = f"{warehouse}/reports/{name}"
        report(sales).write.mode("overwrite").parquet(path)
        stored.append((name, path))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        )
        for name, path in stored
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nightly_sales_batch_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or fresh_work_path(spark, "warehouse")
    return nightly_sales_batch(spark, read_txns(spark, data_dir), read_export_lines(spark, data_dir), warehouse)

"""One sales table to trust: each sale once, unified labels, catalog and registry details.

Sales reach the cleaned table from several kinds of export, and one sale may
come in many times. The date in an export's file name tells which of its
versions is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import set_aside
from tillsight.operators.catalog import LABEL_KINDS, label_normalization_map
from tillsight.schema import SALE_COLUMNS

_FILE_DATE = r"\d{4}-\d{2}-\d{2}"


def latest_by_file_date(sales: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: that of the file with the latest date in its name.

    Names without a date count as the earliest. Ties go to the greatest file
    name, then to the largest total; rows still tied differ in other columns
    only, whose greatest values decide.

    Few sales come in twice, so rows are shuffled before they are compared:
    an aggregate over texts sorts its rows, and the partitions after the shuffle
    are small enough to do so in memory, unlike those of a scan.
    """
    others = [c for c in sales.columns if c not in ("transaction_id", "source_file", "total_amount")]
    dated = F.regexp_extract("source_file", f"({_FILE_DATE})", 1).alias("file_date")
    latest = F.max(F.struct(dated, "source_file", "total_amount", *others)).alias("latest")
    picked = [F.col("transaction_id") if c == "transaction_id" else F.col(f"latest.{c}") for c in sales.columns]
    return sales.repartition("transaction_id").groupBy("transaction_id").agg(latest).select(*picked)


def trusted_sales(sales: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each sale of ``sales`` once, in its latest version, with unified labels and details.

    ``sales`` holds cleaned rows with their ``source_file``. Each category,
    region and payment mode becomes the most frequent spelling of its label
    over all rows, repeated ones included. ``product_name``, ``list_price`` and
    ``tier`` are null for products and shoppers that aren't known.

    The spellings to replace are far fewer than the sales. They are stored first,
    so that Spark knows their size and broadcasts them if it allows, instead of
    shuffling all sales by label.
    """
    replaced = label_normalization_map(sales).where(F.col("raw_value") != F.col("canonical"))
    spellings = set_aside(replaced.select("kind", "raw_value", "canonical"), "spellings")
    rows = latest_by_file_date(sales)
    for kind in LABEL_KINDS:
        unified = spellings.where(F.col("kind") == kind).select(
            F.col("raw_value").alias(kind), F.col("canonical").alias(f"unified_{kind}")
        )
        rows = rows.join(unified, kind, "left").withColumn(kind, F.coalesce(f"unified_{kind}", kind)).drop(f"unified_{kind}")
    details = rows.join(products.select("product_id", "product_name", "list_price"), "product_id", "left").join(
        shoppers.select("customer_id", "tier"), "customer_id", "left"
    )
    return details.select(*SALE_COLUMNS, "total_amount", "source_file", "product_name", "list_price", "tier")

"""Payment mode reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import utc_month
from tillsight.operators.cleaning import WITH_CLEAN_SALES


def payment_mode_usage(sales: DataFrame) -> DataFrame:
    """region, payment_mode, usage_count: sale rows per pair of exact texts that occurs."""
    return sales.groupBy("region", "payment_mode").agg(F.count(F.lit(1)).alias("usage_count"))


def top_payment_modes(sales: DataFrame, n: int = 3) -> DataFrame:
    """region, payment_mode, usage_count, rank: the ``n`` most used modes per region.

    Ties get distinct ranks, broken by payment_mode text. Spark plans the
    ``rank <= n`` filter as a window group limit on both sides of the shuffle,
    so each task forwards at most ``n`` modes per region.
    """
    w = Window.partitionBy("region").orderBy(F.desc("usage_count"), F.asc("payment_mode"))
    return (
        payment_mode_usage(sales)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("region", "payment_mode", "usage_count", "rank")
        .orderBy("region", "rank")
    )


def payment_mode_monthly_share(sales: DataFrame) -> DataFrame:
    """month, payment_mode, usage_count, share of the month's dated sale rows."""
    dated = sales.filter(F.col("timestamp").isNotNull())
    usage = dated.groupBy(utc_month("timestamp").alias("month"), "payment_mode").agg(
        F.count(F.lit(1)).alias("usage_count")
    )
    month_rows = F.sum("usage_count").over(Window.partitionBy("month"))
    return usage.select("month", "payment_mode", "usage_count", (F.col("usage_count") / month_rows).alias("share"))


PAYMENT_MODE_USAGE_SQL = WITH_CLEAN_SALES + """
SELECT region, payment_mode, count(*) AS usage_count FROM sales GROUP BY 1, 2
"""

TOP_PAYMENT_MODES_SQL = WITH_CLEAN_SALES + """
SELECT * FROM (
  SELECT region, payment_mode, usage_count,
         (row_number() OVER (PARTITION BY region ORDER BY usage_count DESC, payment_mode))::INT AS rank
  FROM (SELECT region, payment_mode, count(*) AS usage_count FROM sales GROUP BY 1, 2))
WHERE rank <= 3 ORDER BY region, rank
"""

PAYMENT_MODE_MONTHLY_SHARE_SQL = WITH_CLEAN_SALES + """
SELECT strftime(timestamp, '%Y-%m') AS month, payment_mode, count(*) AS usage_count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY strftime(timestamp, '%Y-%m')) AS share
FROM sales WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

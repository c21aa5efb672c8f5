"""Product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import money_sum
from tillsight.operators.cleaning import WITH_CLEAN_SALES


def top_products_per_category(sales: DataFrame, n: int = 5) -> DataFrame:
    """category, rank, product_id, revenue, units: the ``n`` top-revenue products per category.

    Categories come from the sale rows. Ranks are distinct; ties go to the
    smaller product_id.
    """
    per_product = sales.groupBy("category", "product_id").agg(
        money_sum("total_amount").alias("revenue"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("category", "rank", "product_id", "revenue", "units")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = WITH_CLEAN_SALES + """
SELECT category, rank, product_id, revenue, units FROM (
  SELECT category, product_id, sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units,
         (row_number() OVER (PARTITION BY category ORDER BY sum(total_amount) DESC, product_id))::INT AS rank
  FROM sales GROUP BY 1, 2)
WHERE rank <= 5
"""

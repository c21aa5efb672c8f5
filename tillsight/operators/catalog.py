"""Reports that join sales to the product catalog and the shopper registry,
and the label normalization map.

Sales are always reduced to one row per join key (product, customer or raw
label) before they meet the other table, so each join sees aggregated rows
only; adaptive execution broadcasts the catalog or registry side when its
runtime size is small and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import match_key, money_sum, utc_month
from tillsight.operators.cleaning import WITH_CLEAN_SALES


def catalog_consistency_check(sales: DataFrame, products: DataFrame) -> DataFrame:
    """issue, sales_rows, products for 'unknown_product' and 'category_mismatch' rows."""
    per_label = sales.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("rows"))
    catalog = products.select("product_id", F.col("category").alias("catalog_category"))
    issue = F.when(F.col("catalog_category").isNull(), F.lit("unknown_product")).when(
        F.col("category") != F.col("catalog_category"), F.lit("category_mismatch")
    )
    flagged = per_label.join(catalog, "product_id", "left").withColumn("issue", issue)
    return (
        flagged.filter(F.col("issue").isNotNull())
        .groupBy("issue")
        .agg(F.sum("rows").alias("sales_rows"), F.count_distinct("product_id").alias("products"))
    )


def price_deviation_from_catalog(sales: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, list_price, sales_rows, deviating_rows, min_price, max_price per sold catalog product."""
    per_price = sales.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("rows"))
    catalog = products.select("product_id", "list_price")
    joined = per_price.join(catalog, "product_id", "inner")
    return joined.groupBy("product_id", "list_price").agg(
        F.sum("rows").alias("sales_rows"),
        F.sum(F.when(F.col("price") != F.col("list_price"), F.col("rows")).otherwise(0)).alias("deviating_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def tier_region_revenue(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """tier, home_region, customers, sales_rows, revenue by the registry's tier and home region.

    Customers missing from the registry, or with null registry values, fall
    into the group with null in that column.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("spent")
    )
    registry = shoppers.select("customer_id", "tier", "home_region")
    joined = per_customer.join(registry, "customer_id", "left")
    return joined.groupBy("tier", "home_region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("rows").alias("sales_rows"),
        money_sum("spent").alias("revenue"),
    )


def unregistered_customer_sales(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """month, sales_rows, customers, revenue of customers missing from the registry."""
    per_month = sales.groupBy("customer_id", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("spent")
    )
    unknown = per_month.join(shoppers.select("customer_id"), "customer_id", "left_anti")
    return unknown.groupBy("month").agg(
        F.sum("rows").alias("sales_rows"),
        F.count(F.lit(1)).alias("customers"),
        money_sum("spent").alias("revenue"),
    )


LABEL_KINDS = ("category", "region", "payment_mode")


def label_normalization_map(txns: DataFrame, kinds=LABEL_KINDS) -> DataFrame:
    """kind, raw_value, canonical, rows for every spelling of the label columns.

    Spellings sharing a match key (trimmed, lower-cased text) map to the one
    with the most rows, ties to the smallest text.
    """
    labels = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("raw_value")) for k in kinds])
    ).alias("label")
    stacked = (
        txns.select(labels)
        .select("label.kind", "label.raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("kind", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = stacked.withColumn("match_key", match_key("raw_value"))
    # one row per spelling: the window over a match key sees only its spellings
    w = Window.partitionBy("kind", "match_key").orderBy(F.desc("rows"), F.asc("raw_value"))
    canonical = F.first("raw_value").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return keyed.select("kind", "raw_value", canonical.alias("canonical"), "rows")


def normalized_revenue_by_category(sales: DataFrame, txns: DataFrame) -> DataFrame:
    """category, total_revenue, spellings: revenue per canonical category.

    The canonical spelling of each match key is chosen over all rows of
    ``txns``; the clean ``sales`` rows are summed per raw spelling first and
    then merged. ``spellings`` counts the raw texts among the clean rows that
    were merged into the row.
    """
    mapping = label_normalization_map(txns, kinds=("category",)).select(
        F.col("raw_value").alias("category"), "canonical"
    )
    per_raw = sales.groupBy("category").agg(F.sum("total_amount").alias("revenue"))
    merged = per_raw.join(mapping, "category", "left")
    return merged.groupBy(F.coalesce("canonical", "category").alias("category")).agg(
        money_sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("spellings")
    )


CATALOG_CONSISTENCY_CHECK_SQL = WITH_CLEAN_SALES + """
SELECT issue, count(*) AS sales_rows, count(DISTINCT product_id) AS products FROM (
  SELECT s.product_id,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN s.category <> p.category THEN 'category_mismatch' END AS issue
  FROM sales s LEFT JOIN products p ON s.product_id = p.product_id)
WHERE issue IS NOT NULL GROUP BY 1
"""

PRICE_DEVIATION_FROM_CATALOG_SQL = WITH_CLEAN_SALES + """
SELECT s.product_id, p.list_price, count(*) AS sales_rows,
       count(*) FILTER (WHERE s.price <> p.list_price) AS deviating_rows,
       min(s.price) AS min_price, max(s.price) AS max_price
FROM sales s JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2
"""

TIER_REGION_REVENUE_SQL = WITH_CLEAN_SALES + """
SELECT r.tier, r.home_region, count(DISTINCT s.customer_id) AS customers, count(*) AS sales_rows,
       sum(s.total_amount) AS revenue
FROM sales s LEFT JOIN shoppers r ON s.customer_id = r.customer_id
GROUP BY 1, 2
"""

UNREGISTERED_CUSTOMER_SALES_SQL = WITH_CLEAN_SALES + """
SELECT strftime(timestamp, '%Y-%m') AS month, count(*) AS sales_rows, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue
FROM sales WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
GROUP BY 1
"""

LABEL_NORMALIZATION_MAP_SQL = r"""
WITH raw AS (
  SELECT 'category' AS kind, category AS raw_value FROM txns WHERE category IS NOT NULL
  UNION ALL SELECT 'region', region FROM txns WHERE region IS NOT NULL
  UNION ALL SELECT 'payment_mode', payment_mode FROM txns WHERE payment_mode IS NOT NULL),
counted AS (SELECT kind, raw_value, count(*) AS rows,
                   lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) AS k
            FROM raw GROUP BY 1, 2)
SELECT kind, raw_value,
       first(raw_value ORDER BY rows DESC, raw_value) OVER (PARTITION BY kind, k) AS canonical, rows
FROM counted
"""

NORMALIZED_REVENUE_BY_CATEGORY_SQL = WITH_CLEAN_SALES + r"""
, counted AS (SELECT category AS raw_value, count(*) AS rows,
                     lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS k
              FROM txns WHERE category IS NOT NULL GROUP BY 1),
  mapping AS (SELECT raw_value, first(raw_value ORDER BY rows DESC, raw_value) OVER (PARTITION BY k) AS canonical
              FROM counted)
SELECT m.canonical AS category, sum(s.total_amount) AS total_revenue, count(DISTINCT s.category) AS spellings
FROM sales s JOIN mapping m ON s.category = m.raw_value
GROUP BY 1
"""

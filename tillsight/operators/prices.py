"""Price periods of products, rebuilt from what was charged, and sales off the price in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import utc_date
from tillsight.operators.cleaning import CLEAN_SALES_SQL


def daily_prices_in_force(sales: DataFrame) -> DataFrame:
    """product_id, day, current_price, in_force_since for every day on which a product sold.

    A product's day price is the one on most of its rows (ties: the higher). It
    comes into force when the next sale day has the same day price, so a single
    odd day changes nothing. ``current_price`` is null before the first such day.

    Rows are counted per product, day and price first; the windows then see one
    row per product and day, however well a product sells.
    """
    dated = sales.where("timestamp IS NOT NULL")
    counted = dated.groupBy("product_id", utc_date("timestamp").alias("day"), "price").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("product_id", "day").agg(F.max(F.struct("n", "price")).getField("price").alias("day_price"))
    in_order = Window.partitionBy("product_id").orderBy("day")
    confirmed = F.when(F.col("day_price") == F.lead("day_price").over(in_order), F.col("day_price"))
    priced = usual.withColumn("confirmed", confirmed).withColumn(
        "current_price", F.last("confirmed", ignorenulls=True).over(in_order)
    )
    changed = ~F.col("current_price").eqNullSafe(F.lag("current_price").over(in_order))
    started = priced.withColumn("started", F.when(changed & F.col("current_price").isNotNull(), F.col("day")))
    since = F.last("started", ignorenulls=True).over(in_order).alias("in_force_since")
    return started.select("product_id", "day", "current_price", since)


def price_periods(sales: DataFrame) -> DataFrame:
    """product_id, price, in_force_since, last_sold: one row per unbroken run of sale days with one price in force."""
    daily = daily_prices_in_force(sales).where("current_price IS NOT NULL")
    return daily.groupBy("product_id", F.col("current_price").alias("price"), "in_force_since").agg(
        F.max("day").alias("last_sold")
    )


def off_price_sales(sales: DataFrame) -> DataFrame:
    """The sales charged off the price in force: transaction_id, product_id, sold_at, price, current_price, in_force_since.

    Repeated rows are listed as often as they occur. The join is on product and
    day, so a product that holds a large part of all sales is spread over its days.
    """
    charged = sales.where("timestamp IS NOT NULL").select(
        "transaction_id",
        "product_id",
        F.col("timestamp").alias("sold_at"),
        utc_date("timestamp").alias("day"),
        "price",
    )
    in_force = daily_prices_in_force(sales).where("current_price IS NOT NULL")
    off = charged.join(in_force, ["product_id", "day"]).where("price != current_price")
    return off.select("transaction_id", "product_id", "sold_at", "price", "current_price", "in_force_since")


# The price in force on a day is that of the latest sale day up to it which the next sale day confirmed.
OFF_PRICE_SALES_SQL = "WITH sales AS (" + CLEAN_SALES_SQL + r"""),
counted AS (
  SELECT product_id, timestamp::date AS day, price, count(*) AS n FROM sales WHERE timestamp IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT product_id, day, arg_max(price, (n, price)) AS day_price, row_number() OVER (PARTITION BY product_id ORDER BY day) AS i
  FROM counted GROUP BY 1, 2),
confirmed AS (
  SELECT a.product_id, a.i, a.day_price FROM daily a JOIN daily b
  ON a.product_id = b.product_id AND b.i = a.i + 1 AND a.day_price = b.day_price),
in_force AS (
  SELECT d.product_id, d.day, d.i, max(c.i) AS confirmed_i, arg_max(c.day_price, c.i) AS current_price
  FROM daily d JOIN confirmed c ON c.product_id = d.product_id AND c.i <= d.i GROUP BY 1, 2, 3),
since AS (
  SELECT f.product_id, f.day, f.current_price,
         coalesce((SELECT max(o.i) FROM in_force o
                   WHERE o.product_id = f.product_id AND o.i < f.i AND o.current_price != f.current_price), 0) AS before
  FROM in_force f)
SELECT s.transaction_id, s.product_id, s.timestamp AS sold_at, s.price, f.current_price,
       (SELECT min(g.day) FROM in_force g WHERE g.product_id = f.product_id AND g.i > f.before) AS in_force_since
FROM sales s JOIN since f ON s.product_id = f.product_id AND s.timestamp::date = f.day
WHERE s.price != f.current_price
"""

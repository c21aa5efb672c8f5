"""Returns traced to the purchases that they refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import utc_date
from tillsight.operators.cleaning import WITH_CLEAN_SALES


def trace_returns(sales: DataFrame) -> DataFrame:
    """Each return with the latest purchase of the same customer and product up to its time.

    transaction_id, customer_id, product_id, quantity, price, returned_at, and
    the purchase's purchase_id, purchased_at and purchase_price, null if there is
    none. Of purchases at the same time, the greatest id and then the highest
    price count. Repeated returns stay, repeated purchases change nothing.

    An as-of search in two steps, so that a busy account and product don't fill
    one task: within a day, rows of one minute count as one; across days, only
    the last purchase of each day takes part.
    """
    dated = sales.where(F.col("timestamp").isNotNull() & (F.col("quantity") != 0)).withColumn("day", utc_date("timestamp"))
    returned = dated.where("quantity < 0")
    bought = F.when(F.col("quantity") > 0, F.struct("timestamp", "transaction_id", "price"))
    pair = ["customer_id", "product_id"]
    moments = dated.groupBy(*pair, "day", "timestamp").agg(
        F.max(bought).alias("purchase"), F.bool_or(F.col("quantity") < 0).alias("has_return")
    )
    same_day = Window.partitionBy(*pair, "day").orderBy("timestamp")
    in_day = moments.withColumn("latest", F.last("purchase", ignorenulls=True).over(same_day)).where("has_return")

    earlier_days = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*pair, "day").agg(F.max("purchase").alias("last_purchase"), F.bool_or("has_return").alias("has_return"))
    before = days.withColumn("before", F.last("last_purchase", ignorenulls=True).over(earlier_days)).where("has_return")
    found = in_day.join(before.select(*pair, "day", "before"), [*pair, "day"]).select(
        *pair, "timestamp", F.coalesce("latest", "before").alias("purchase")
    )
    return returned.join(found, [*pair, "timestamp"]).select(
        "transaction_id",
        *pair,
        "quantity",
        "price",
        F.col("timestamp").alias("returned_at"),
        F.col("purchase.transaction_id").alias("purchase_id"),
        F.col("purchase.timestamp").alias("purchased_at"),
        F.col("purchase.price").alias("purchase_price"),
    )


TRACE_RETURNS_SQL = WITH_CLEAN_SALES + r"""
SELECT transaction_id, r.customer_id, r.product_id, quantity, price, r.timestamp AS returned_at,
       p.id AS purchase_id, p.at AS purchased_at, p.paid AS purchase_price
FROM (SELECT * FROM sales WHERE quantity < 0 AND timestamp IS NOT NULL) r
LEFT JOIN LATERAL (
  SELECT b.transaction_id AS id, b.timestamp AS at, b.price AS paid FROM sales b
  WHERE b.customer_id = r.customer_id AND b.product_id = r.product_id AND b.quantity > 0 AND b.timestamp <= r.timestamp
  ORDER BY b.timestamp DESC, b.transaction_id DESC, b.price DESC LIMIT 1) p ON true
"""

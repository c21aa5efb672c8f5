"""How a month's revenue changed after its books were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import line_total, parse_sale_time, utc_month
from tillsight.operators.cleaning import drop_incomplete_rows
from tillsight.schema import MONEY


def monthly_revenue_restatement(txns: DataFrame, close_after_days: int = 1) -> DataFrame:
    """month, reported_revenue, current_revenue, late_sales, late_revenue, corrected_revenue.

    A month closes ``close_after_days`` days after its end. At any moment a sale
    counts once, as its clean row received last so far, in the month of that
    row's sale time. What was reported at the close, what came in late and what
    was corrected since add up to the current revenue exactly.

    A row is first known at the close of some month. Only the last row of a sale
    within each such month can ever count at a close, so a sale is reduced to one
    row per month before its versions are put in order, however often it repeats.
    """
    clean = drop_incomplete_rows(txns).select(
        "transaction_id",
        utc_month(F.col("received_at") - F.make_dt_interval(F.lit(close_after_days))).alias("known"),
        F.struct(
            "received_at",
            "export_file",
            line_total("quantity", "price").alias("amount"),
            parse_sale_time("timestamp").alias("sold_at"),
        ).alias("version"),
    )
    versions = clean.groupBy("transaction_id", "known").agg(F.max("version").alias("version"))
    of_sale = Window.partitionBy("transaction_id").orderBy("known")
    dated = versions.select(
        utc_month("version.sold_at").alias("month"),
        "known",
        F.col("version.amount").alias("amount"),
        F.first("known").over(of_sale).alias("first_known"),
        F.lead("known").over(of_sale).alias("replaced"),
    ).where("month IS NOT NULL")
    month, current = F.col("month"), F.col("replaced").isNull()
    at_close = (F.col("known") <= month) & (current | (F.col("replaced") > month))
    late = current & (F.col("first_known") > month)

    def revenue(rows):
        return F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast(MONEY)

    totals = (
        dated.where(at_close | current)
        .groupBy("month")
        .agg(
            revenue(at_close).alias("reported_revenue"),
            revenue(current).alias("current_revenue"),
            F.count_if(late).alias("late_sales"),
            revenue(late).alias("late_revenue"),
        )
    )
    corrected = F.col("current_revenue") - F.col("reported_revenue") - F.col("late_revenue")
    return totals.withColumn("corrected_revenue", corrected.cast(MONEY))


# The table as it was at every month's close, rebuilt month by month.
MONTHLY_REVENUE_RESTATEMENT_SQL = r"""
WITH clean AS (
  SELECT transaction_id, received_at::timestamp AS received_at, export_file, quantity * price AS amount,
         CASE WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(timestamp, '%m/%d/%Y %H:%M') END AS ts
  FROM txns WHERE COLUMNS(*) IS NOT NULL),
months AS (
  SELECT DISTINCT date_trunc('month', ts) AS month, date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closes
  FROM clean WHERE ts IS NOT NULL),
closing AS (
  SELECT month, transaction_id, arg_max(struct_pack(ts, amount), (received_at, export_file, amount, ts IS NOT NULL, ts)) AS v
  FROM months JOIN clean ON received_at < closes GROUP BY 1, 2),
today AS (
  SELECT transaction_id, arg_max(struct_pack(ts, amount), (received_at, export_file, amount, ts IS NOT NULL, ts)) AS v
  FROM clean GROUP BY 1),
reported AS (
  SELECT month, sum(v.amount) AS revenue FROM closing WHERE date_trunc('month', v.ts) = month GROUP BY 1),
present AS (
  SELECT date_trunc('month', v.ts) AS month, sum(v.amount) AS revenue, count(*) FILTER (WHERE c.month IS NULL) AS late,
         sum(v.amount) FILTER (WHERE c.month IS NULL) AS late_revenue
  FROM today LEFT JOIN (SELECT month, transaction_id FROM closing) c
       ON c.transaction_id = today.transaction_id AND c.month = date_trunc('month', today.v.ts)
  WHERE today.v.ts IS NOT NULL GROUP BY 1)
SELECT strftime(month, '%Y-%m') AS month, coalesce(r.revenue, 0) AS reported_revenue,
       coalesce(p.revenue, 0) AS current_revenue, coalesce(late, 0) AS late_sales,
       coalesce(late_revenue, 0) AS late_revenue,
       coalesce(p.revenue, 0) - coalesce(r.revenue, 0) - coalesce(late_revenue, 0) AS corrected_revenue
FROM reported r FULL JOIN present p USING (month)
"""

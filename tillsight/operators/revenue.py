"""Revenue reports over the cleaned sales table.

Input is the cleaned sales table (see :mod:`tillsight.operators.cleaning`):
the nine sale columns with ``timestamp`` parsed, plus ``total_amount``. Every
report aggregates partially in each task before it shuffles, so a busy
category, region or day does not skew the exchange. Money stays exact
(decimal) until a ratio or statistic asks for a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import money_sum, utc_date, utc_hour, utc_month, utc_year
from tillsight.operators.cleaning import WITH_CLEAN_SALES
from tillsight.schema import MONEY


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """category, total_revenue: exact revenue per category text, largest first."""
    return (
        sales.groupBy("category")
        .agg(money_sum("total_amount").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("category"))
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """date, daily_revenue: revenue per UTC sale day; unknown sale times form a null day."""
    return (
        sales.groupBy(utc_date("timestamp").alias("date"))
        .agg(money_sum("total_amount").alias("daily_revenue"))
        .orderBy(F.asc_nulls_first("date"))
    )


def peak_daily_revenue(sales: DataFrame) -> DataFrame:
    """One row, peak_revenue: the largest daily revenue (null only without rows)."""
    return daily_revenue(sales).agg(F.max("daily_revenue").alias("peak_revenue"))


def trend_bar(revenue, peak, width: int = 50):
    """``floor(revenue / peak * width)`` asterisks, computed in double in that order.

    A negative length gives an empty bar, and so does a peak that is not
    positive; a null revenue gives null.
    """
    revenue = F.col(revenue) if isinstance(revenue, str) else revenue
    n = F.floor(revenue.cast("double") / peak.cast("double") * F.lit(float(width)))
    n = F.least(F.greatest(n, F.lit(0)), F.lit(width)).cast("int")
    bar = F.when(peak > 0, F.repeat(F.lit("*"), n)).otherwise(F.lit(""))
    return F.when(revenue.isNull(), F.lit(None).cast("string")).otherwise(bar)


def daily_revenue_trend(sales: DataFrame, width: int = 50) -> DataFrame:
    """date, daily_revenue, trend: each day with a text bar scaled to the peak day.

    The peak is a scalar subquery over the same daily totals; Spark runs it
    once and reuses the daily aggregation, so no join and no single-task
    window is needed.
    """
    daily = daily_revenue(sales)
    peak = daily.agg(F.max("daily_revenue")).scalar()
    return daily.withColumn("trend", trend_bar("daily_revenue", peak, width)).orderBy(F.asc_nulls_first("date"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """month, category, monthly_revenue: revenue per UTC ``yyyy-MM`` and category."""
    return (
        sales.groupBy(utc_month("timestamp").alias("month"), "category")
        .agg(money_sum("total_amount").alias("monthly_revenue"))
        .orderBy(F.asc_nulls_first("month"), F.asc("category"))
    )


def average_order_value(sales: DataFrame) -> DataFrame:
    """region, average_order_value: mean line total per region, rounded to cents.

    The mean is over sale rows, not distinct transactions. Spark's decimal
    average keeps six decimals (rounded half up) and the cast rounds half up
    to two.
    """
    return (
        sales.groupBy("region")
        .agg(F.avg("total_amount").cast(MONEY).alias("average_order_value"))
        .orderBy("region")
    )


def most_sold_category(sales: DataFrame, n: int = 1) -> DataFrame:
    """category, total_quantity_sold: the category with the most units (ties: smallest text)."""
    return (
        sales.groupBy("category")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"))
        .orderBy(F.desc("total_quantity_sold"), F.asc("category"))
        .limit(n)
    )


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """category, total_revenue, share of all revenue (null when the grand total is zero)."""
    per_category = sales.groupBy("category").agg(money_sum("total_amount").alias("total_revenue"))
    # the grand total is the sum of the category totals: the subquery reuses
    # the same aggregation instead of scanning the table again
    grand = per_category.agg(money_sum("total_revenue")).scalar()
    share = F.when(grand != 0, F.col("total_revenue").cast("double") / grand.cast("double"))
    return per_category.withColumn("share", share)


def _with_previous(df: DataFrame, key: str, period: str, previous_of, value: str, prev: str) -> DataFrame:
    """Attach the value of the same ``key`` in the immediately preceding period.

    ``df`` is already aggregated to one row per (key, period); a window per
    key ordered by period reads the row before and keeps its value only when
    that row is the period just before (``previous_of(period)``).
    """
    w = Window.partitionBy(key).orderBy(period)
    before = F.lag(F.col(period)).over(w)
    return df.withColumn(prev, F.when(before == previous_of(F.col(period)), F.lag(F.col(value)).over(w)))


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """category, month, revenue, prev_revenue, growth: month-over-month change.

    prev_revenue is the same category's revenue in the calendar month just
    before (null if it had none); growth is null when prev_revenue is null or 0.
    """
    dated = sales.filter(F.col("timestamp").isNotNull())
    monthly = dated.groupBy(
        "category", F.trunc(utc_date("timestamp"), "month").alias("month_start")
    ).agg(money_sum("total_amount").alias("revenue"))
    joined = _with_previous(
        monthly, "category", "month_start", lambda m: F.add_months(m, -1), "revenue", "prev_revenue"
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return joined.select(
        "category",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "revenue",
        "prev_revenue",
        growth.alias("growth"),
    )


def daily_revenue_moving_average(sales: DataFrame, days: int = 7) -> DataFrame:
    """date, daily_revenue, trailing_7d_revenue, moving_avg_7d.

    The trailing total over calendar days d-6..d is built by letting each
    day's total contribute to the seven dates it covers (its own date at
    offset 0) and summing per date: one distributed aggregate over the daily
    totals, with no join back and no single-partition window over all dates.
    """
    daily = (
        sales.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(money_sum("total_amount").alias("daily_revenue"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "date", "daily_revenue"
    ).select(F.date_add("date", F.col("offset")).alias("date"), "offset", "daily_revenue")
    own = F.col("offset") == 0
    per_date = spread.groupBy("date").agg(
        F.max(F.when(own, F.col("daily_revenue"))).alias("daily_revenue"),
        F.count_if(own).alias("has_sales"),
        money_sum("daily_revenue").alias(f"trailing_{days}d_revenue"),
    )
    return per_date.filter(F.col("has_sales") > 0).select(
        "date",
        "daily_revenue",
        f"trailing_{days}d_revenue",
        (F.col(f"trailing_{days}d_revenue").cast("double") / F.lit(float(days))).alias(f"moving_avg_{days}d"),
    )


def region_category_rollup(sales: DataFrame) -> DataFrame:
    """level, region, category, revenue, sales_rows at three levels.

    Level 0 is each (region, category), level 1 each region with category
    null, level 2 the grand total. The rollup copies rows once per level, so
    sales are summed by region and category before it.
    """
    cells = sales.groupBy("region", "category").agg(
        money_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    rolled = cells.rollup("region", "category").agg(
        F.grouping_id().alias("gid"),
        money_sum("amount").alias("revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("sales_rows"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "region", "category", "revenue", "sales_rows")


def returns_summary(sales: DataFrame) -> DataFrame:
    """month, category, return_rows, returned_units, refund_amount for rows with quantity < 0."""
    returns = sales.filter(F.col("quantity") < 0)
    return returns.groupBy(utc_month("timestamp").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("return_rows"),
        F.sum(-F.col("quantity").cast("bigint")).alias("returned_units"),
        money_sum(-F.col("total_amount")).alias("refund_amount"),
    )


def year_over_year_category_revenue(sales: DataFrame) -> DataFrame:
    """category, year, revenue, prev_year_revenue, change versus the year before."""
    yearly = (
        sales.filter(F.col("timestamp").isNotNull())
        .groupBy("category", utc_year("timestamp").cast("int").alias("year"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    joined = _with_previous(yearly, "category", "year", lambda y: y - 1, "revenue", "prev_year_revenue")
    return joined.select(
        "category",
        "year",
        "revenue",
        "prev_year_revenue",
        (F.col("revenue") - F.col("prev_year_revenue")).cast(MONEY).alias("change"),
    )


def hourly_weekday_profile(sales: DataFrame) -> DataFrame:
    """weekday (1 = Monday .. 7 = Sunday), hour (0-23), sales_rows, revenue."""
    dated = sales.filter(F.col("timestamp").isNotNull())
    weekday = (F.weekday(utc_date("timestamp")) + 1).cast("int")
    return dated.groupBy(weekday.alias("weekday"), utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales_rows"), money_sum("total_amount").alias("revenue")
    )


def sales_anomaly_days(sales: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """date, daily_revenue, baseline_mean, baseline_sd, z for days far from the last four weeks.

    The baseline of day d is the mean and sample standard deviation of
    revenue over days d-28..d-1, days without sales counting as 0. Each day's
    total contributes its revenue to the 28 dates that follow it,
    and itself at offset 0; one aggregate per date then gives the moments,
    so days without sales need no rows and nothing is joined back. Only days
    with at least 28 days of history (d - 28 >= first day) qualify.
    """
    daily = (
        sales.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(money_sum("total_amount").alias("daily_revenue"))
    )
    # the first sale day: Spark answers this from the sale-time column alone
    first_day = daily.agg(F.min("date")).scalar()
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days))).alias("offset"), "date", "daily_revenue"
    ).select(F.date_add("date", F.col("offset")).alias("date"), "offset", "daily_revenue")
    own, past = F.col("offset") == 0, F.col("offset") > 0
    r = F.col("daily_revenue").cast("double")
    per_date = spread.groupBy("date").agg(
        F.max(F.when(own, F.col("daily_revenue"))).alias("daily_revenue"),
        F.count_if(own).alias("has_sales"),
        F.sum(F.when(past, r).otherwise(0.0)).alias("s"),
        F.count_if(past).alias("k"),
        F.coalesce(F.var_samp(F.when(past, r)), F.lit(0.0)).alias("v"),
    )
    n = float(window_days)
    mean = F.col("s") / F.lit(n)
    # squares around the mean of the k days with sales, and what the n - k days at zero add to them
    mean_k = F.coalesce(F.try_divide("s", "k"), F.lit(0.0))
    missing = F.col("k") * (F.lit(n) - F.col("k")) / F.lit(n) * mean_k * mean_k
    var = (F.greatest(F.col("k") - 1, F.lit(0)) * F.col("v") + missing) / F.lit(n - 1.0)
    scored = per_date.filter((F.col("has_sales") > 0) & (F.date_sub("date", window_days) >= first_day)).select(
        "date", "daily_revenue", mean.alias("baseline_mean"), F.sqrt(var).alias("baseline_sd")
    )
    z = F.when(
        F.col("baseline_sd") > 0,
        (F.col("daily_revenue").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd"),
    )
    return scored.withColumn("z", z).filter((F.col("baseline_sd") > 0) & (F.abs("z") > threshold))


# The reports as DuckDB statements; ``sales`` is the cleaned table. The tests run
# them on the same tables and compare.

REVENUE_BY_CATEGORY_SQL = WITH_CLEAN_SALES + """
SELECT category, sum(total_amount) AS total_revenue FROM sales GROUP BY 1 ORDER BY 2 DESC, 1
"""

DAILY_REVENUE_SQL = WITH_CLEAN_SALES + """
SELECT timestamp::DATE AS date, sum(total_amount) AS daily_revenue FROM sales GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PEAK_DAILY_REVENUE_SQL = WITH_CLEAN_SALES + """
SELECT max(daily_revenue) AS peak_revenue
FROM (SELECT timestamp::DATE AS date, sum(total_amount) AS daily_revenue FROM sales GROUP BY 1)
"""

DAILY_REVENUE_TREND_SQL = WITH_CLEAN_SALES + """
, daily AS (SELECT timestamp::DATE AS date, sum(total_amount) AS daily_revenue FROM sales GROUP BY 1)
SELECT date, daily_revenue,
       CASE WHEN peak > 0 THEN repeat('*', greatest(floor(daily_revenue::DOUBLE / peak::DOUBLE * 50), 0)::INT)
            ELSE '' END AS trend
FROM daily, (SELECT max(daily_revenue) AS peak FROM daily)
ORDER BY date NULLS FIRST
"""

MONTHLY_REVENUE_SQL = WITH_CLEAN_SALES + """
SELECT strftime(timestamp, '%Y-%m') AS month, category, sum(total_amount) AS monthly_revenue
FROM sales GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

AVERAGE_ORDER_VALUE_SQL = WITH_CLEAN_SALES + """
SELECT region, round(round(avg(total_amount), 6), 2) AS average_order_value FROM sales GROUP BY 1 ORDER BY 1
"""

MOST_SOLD_CATEGORY_SQL = WITH_CLEAN_SALES + """
SELECT category, sum(quantity)::BIGINT AS total_quantity_sold FROM sales GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

CATEGORY_REVENUE_SHARE_SQL = WITH_CLEAN_SALES + """
SELECT category, sum(total_amount) AS total_revenue,
       CASE WHEN (SELECT sum(total_amount) FROM sales) <> 0
            THEN sum(total_amount)::DOUBLE / (SELECT sum(total_amount) FROM sales)::DOUBLE END AS share
FROM sales GROUP BY 1
"""

MONTHLY_REVENUE_GROWTH_SQL = WITH_CLEAN_SALES + """
, m AS (SELECT category, date_trunc('month', timestamp)::DATE AS month_start, sum(total_amount) AS revenue
        FROM sales WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.category, strftime(a.month_start, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.month_start = a.month_start - INTERVAL 1 MONTH
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = WITH_CLEAN_SALES + """
, d AS (SELECT timestamp::DATE AS date, sum(total_amount) AS daily_revenue FROM sales
        WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT a.date, a.daily_revenue, sum(b.daily_revenue) AS trailing_7d_revenue,
       sum(b.daily_revenue)::DOUBLE / 7 AS moving_avg_7d
FROM d a JOIN d b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.daily_revenue
"""

REGION_CATEGORY_ROLLUP_SQL = WITH_CLEAN_SALES + """
SELECT (CASE grouping(region, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       region, category, sum(total_amount) AS revenue, count(*) AS sales_rows
FROM sales GROUP BY ROLLUP (region, category)
"""

RETURNS_SUMMARY_SQL = WITH_CLEAN_SALES + """
SELECT strftime(timestamp, '%Y-%m') AS month, category, count(*) AS return_rows,
       sum(-quantity)::BIGINT AS returned_units, sum(-total_amount) AS refund_amount
FROM sales WHERE quantity < 0 GROUP BY 1, 2
"""

YEAR_OVER_YEAR_CATEGORY_REVENUE_SQL = WITH_CLEAN_SALES + """
, y AS (SELECT category, year(timestamp)::INT AS year, sum(total_amount) AS revenue
        FROM sales WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.revenue, b.revenue AS prev_year_revenue, a.revenue - b.revenue AS change
FROM y a LEFT JOIN y b ON a.category = b.category AND b.year = a.year - 1
"""

HOURLY_WEEKDAY_PROFILE_SQL = WITH_CLEAN_SALES + """
SELECT isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour, count(*) AS sales_rows,
       sum(total_amount) AS revenue
FROM sales WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

SALES_ANOMALY_DAYS_SQL = WITH_CLEAN_SALES + """
, d AS (SELECT timestamp::DATE AS date, sum(total_amount) AS daily_revenue FROM sales
        WHERE timestamp IS NOT NULL GROUP BY 1),
  bounds AS (SELECT min(date) AS first_day, max(date) AS last_day FROM d),
  days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM bounds),
  filled AS (SELECT days.date, coalesce(d.daily_revenue, 0)::DOUBLE AS r FROM days LEFT JOIN d USING (date)),
  base AS (SELECT date, avg(r) OVER w AS baseline_mean, stddev_samp(r) OVER w AS baseline_sd,
                  count(*) OVER w AS n
           FROM filled WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT d.date, d.daily_revenue, base.baseline_mean, base.baseline_sd,
       (d.daily_revenue::DOUBLE - base.baseline_mean) / base.baseline_sd AS z
FROM d JOIN base USING (date), bounds
WHERE d.date - 28 >= bounds.first_day AND base.n = 28 AND base.baseline_sd > 0
  AND abs((d.daily_revenue::DOUBLE - base.baseline_mean) / base.baseline_sd) > 3
"""


def store_of(export_file):
    """Store code of an export file named ``<store>/<file>.csv`` (null if unnamed)."""
    c = F.col(export_file) if isinstance(export_file, str) else export_file
    store = F.regexp_extract(c, r"^([^/]+)/", 1)
    return F.when(store != "", store)


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """store, date, sales_rows, revenue per store and UTC sale day.

    The store is the folder of the export file the row came in; rows whose
    sale time does not parse form the store's null-date row.
    """
    return sales.groupBy(store_of("export_file").alias("store"), utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("sales_rows"), money_sum("total_amount").alias("revenue")
    )


STORE_DAILY_REVENUE_SQL = WITH_CLEAN_SALES + """
SELECT nullif(regexp_extract(export_file, '^([^/]+)/', 1), '') AS store, timestamp::DATE AS date,
       count(*) AS sales_rows, sum(total_amount) AS revenue
FROM sales GROUP BY 1, 2
"""


def store_category_mix(sales: DataFrame) -> DataFrame:
    """store, month, category, revenue, share of the store's revenue in that month.

    Dated clean rows only. The store-month total is a window sum over the
    (store, month, category) sums, so each window partition holds one row per
    category. share is null when the store-month total is zero.
    """
    dated = sales.filter(F.col("timestamp").isNotNull())
    mix = dated.groupBy(
        store_of("export_file").alias("store"), utc_month("timestamp").alias("month"), "category"
    ).agg(money_sum("total_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("store", "month"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return mix.select("store", "month", "category", "revenue", share.alias("share"))


STORE_CATEGORY_MIX_SQL = WITH_CLEAN_SALES + """
SELECT nullif(regexp_extract(export_file, '^([^/]+)/', 1), '') AS store, strftime(timestamp, '%Y-%m') AS month,
       category, sum(total_amount) AS revenue,
       CASE WHEN sum(sum(total_amount)) OVER w <> 0
            THEN sum(total_amount)::DOUBLE / (sum(sum(total_amount)) OVER w)::DOUBLE END AS share
FROM sales WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
WINDOW w AS (PARTITION BY nullif(regexp_extract(export_file, '^([^/]+)/', 1), ''), strftime(timestamp, '%Y-%m'))
"""

"""Approximate and sampled reports.

Distinct counts use HyperLogLog sketches that stay exact for small sets, and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``: both are
fixed-size aggregation buffers merged across tasks, so they stay cheap however
many rows a group has. The sampled revenue estimate reads a Bernoulli sample
of the rows and reports a confidence interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import utc_date
from tillsight.operators.cleaning import WITH_CLEAN_SALES


def approx_distinct_customers_by_region(sales: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """region, est_customers: estimated distinct customers per region.

    With 2^14 buckets a sketch lists small sets item by item and estimates
    large ones within about one percent.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_buckets)
    return sales.groupBy("region").agg(F.hll_sketch_estimate(sketch).alias("est_customers"))


def approx_daily_distinct_customers(sales: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """date, est_customers: estimated distinct customers per UTC sale day (dated rows only)."""
    dated = sales.filter(F.col("timestamp").isNotNull())
    return dated.groupBy(utc_date("timestamp").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_buckets)).alias("est_customers")
    )


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """region, p50, p90, p99 of the line value (as double), rank error about 1/``accuracy``."""
    amount = F.col("total_amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("region").agg(q.alias("q")).select(
        "region", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """product_id, est_units for the ``n`` products with the most units sold.

    Units per product are summed with a partial aggregate in every task, so
    only one row per product and task crosses the shuffle; the catalog size
    bounds that, and the result is exact, which is within any error bound.
    """
    units = sales.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("est_units"))
    return units.orderBy(F.desc("est_units"), F.asc("product_id")).limit(n)


def sampled_category_revenue(
    sales: DataFrame, fraction: float = 0.1, seed: int = 7, z: float = 1.96, least_rows: int = 500
) -> DataFrame:
    """category, sample_rows, est_revenue, std_error, ci_low, ci_high.

    Each row enters the sample independently with its category's probability:
    ``fraction``, or more where a category is so small that fewer than
    ``least_rows`` rows would be expected. So every category gets an estimate,
    and the smallest ones are counted whole.
    est_revenue is the Horvitz-Thompson total (sample sum / fraction); its
    variance under Bernoulli sampling is estimated by
    (1 - fraction) / fraction^2 * sum of squared sampled amounts, and the
    interval is est_revenue +/- ``z`` standard errors. With fraction 1 the
    estimate is the exact revenue and the interval has width 0.
    """
    sizes = sales.groupBy(F.col("category").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    chance = F.least(F.lit(1.0), F.greatest(F.lit(fraction), F.lit(float(least_rows)) / F.col("n")))
    chances = sizes.select("name", chance.alias("chance"))
    drawn = sales.select("category", "total_amount", F.rand(seed).alias("draw"))
    sample = drawn.join(chances, F.col("category").eqNullSafe(F.col("name"))).where("draw < chance")
    amount = F.col("total_amount").cast("double")
    per_category = sample.groupBy("category").agg(
        F.first("chance").alias("p"),
        F.count(F.lit(1)).alias("sample_rows"),
        F.sum(amount).alias("s"),
        F.sum(amount * amount).alias("ss"),
    )
    est = F.col("s") / F.col("p")
    se = F.sqrt(F.col("ss") * (1 - F.col("p")) / (F.col("p") * F.col("p")))
    return per_category.select(
        "category",
        "sample_rows",
        est.alias("est_revenue"),
        se.alias("std_error"),
        (est - F.lit(z) * se).alias("ci_low"),
        (est + F.lit(z) * se).alias("ci_high"),
    )


# Exact figures the estimates are checked against.

EXACT_DISTINCT_CUSTOMERS_BY_REGION_SQL = WITH_CLEAN_SALES + """
SELECT region, count(DISTINCT customer_id) AS customers FROM sales GROUP BY 1
"""

EXACT_DAILY_DISTINCT_CUSTOMERS_SQL = WITH_CLEAN_SALES + """
SELECT timestamp::DATE AS date, count(DISTINCT customer_id) AS customers FROM sales
WHERE timestamp IS NOT NULL GROUP BY 1
"""

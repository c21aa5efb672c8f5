"""Report jobs over a data folder.

Every report over clean rows reads the stored cleaned sales table
(:func:`tillsight.plans.stored.stored_clean_sales`): the ingest step scans
``txns`` once, with the null check, time parsing and line totals, and each
report then scans only the two or three columns it aggregates. The table is
rewritten only when the input files change, so a batch of reports pays for
cleaning once. Jobs over all raw rows (profiles, label maps) read ``txns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    baskets,
    catalog,
    customers,
    estimates,
    learning,
    misspellings,
    outlook,
    payments,
    prices,
    products,
    quality,
    restatement,
    returns,
    revenue,
    sql_reports,
)
from tillsight.operators.cleaning import clean_sales
from tillsight.config import fresh_work_path
from tillsight.plans.stored import stored_clean_sales
from tillsight.sources.tables import read_products, read_shoppers, read_txns


def clean_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of ``txns`` computed inside the caller's plan (no stored table)."""
    return clean_sales(read_txns(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned sales table of ``data_dir``."""
    return stored_clean_sales(spark, data_dir)


# Report jobs of the nightly report programs.

def revenue_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per category, largest first."""
    return revenue.revenue_by_category(stored_clean_sales(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five biggest spenders."""
    return customers.top_customers(stored_clean_sales(spark, data_dir))


def top_payment_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most used payment modes per region."""
    return payments.top_payment_modes(stored_clean_sales(spark, data_dir))


def daily_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a bar scaled to the peak day."""
    return revenue.daily_revenue_trend(stored_clean_sales(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Purchase-frequency segment of every customer, from the stored cleaned table.

    The job's second result, customers per segment, is written as Parquet to
    ``summary_path`` (a fresh folder under the shared folder by default).
    """
    segments, summary = customer_segments_report(spark, data_dir)
    summary.write.mode("overwrite").parquet(summary_path or fresh_work_path(spark, "segment_summary"))
    return segments


def customer_segments_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both results of the segment job: per-customer segments and customers per segment."""
    segments = customers.customer_segments(stored_clean_sales(spark, data_dir))
    return segments, customers.segment_summary(segments)


# Further reports over the cleaned table.

def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(sales(spark, data_dir))


def peak_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.peak_daily_revenue(sales(spark, data_dir))


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(sales(spark, data_dir))


def average_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.average_order_value(sales(spark, data_dir))


def most_sold_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.most_sold_category(sales(spark, data_dir))


def category_revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_revenue_share(sales(spark, data_dir))


def monthly_revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_growth(sales(spark, data_dir))


def daily_revenue_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue_moving_average(sales(spark, data_dir))


def region_category_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.region_category_rollup(sales(spark, data_dir))


def returns_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.returns_summary(sales(spark, data_dir))


def year_over_year_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.year_over_year_category_revenue(sales(spark, data_dir))


def hourly_weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.hourly_weekday_profile(sales(spark, data_dir))


def sales_anomaly_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sales_anomaly_days(sales(spark, data_dir))


def payment_mode_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_mode_usage(sales(spark, data_dir))


def payment_mode_monthly_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_mode_monthly_share(sales(spark, data_dir))


def purchase_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency(sales(spark, data_dir))


def segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_summary(customers.customer_segments(sales(spark, data_dir)))


def segment_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_revenue(sales(spark, data_dir))


def top_customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_region(sales(spark, data_dir))


def customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(sales(spark, data_dir))


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(sales(spark, data_dir))


def customer_region_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_region_spread(sales(spark, data_dir))


def customer_purchase_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_purchase_sessions(sales(spark, data_dir))


def category_pair_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.category_pair_affinity(sales(spark, data_dir))


def top_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_category(sales(spark, data_dir))


def catalog_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_consistency_check(sales(spark, data_dir), read_products(spark, data_dir))


def price_deviation_from_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_deviation_from_catalog(sales(spark, data_dir), read_products(spark, data_dir))


def tier_region_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.tier_region_revenue(sales(spark, data_dir), read_shoppers(spark, data_dir))


def unregistered_customer_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unregistered_customer_sales(sales(spark, data_dir), read_shoppers(spark, data_dir))


def label_normalization_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.label_normalization_map(read_txns(spark, data_dir))


def normalized_revenue_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.normalized_revenue_by_category(sales(spark, data_dir), read_txns(spark, data_dir))


def txns_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.txns_column_profile(read_txns(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_txns(spark, data_dir))


def query_sales_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows registered as ``sales``; transactions per region by SQL."""
    return sql_reports.query_sales(sales(spark, data_dir), sql_reports.REGION_TRANSACTIONS)


def sql_sales_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL report job over the stored cleaned table."""
    return sql_reports.sql_sales_reports(stored_clean_sales(spark, data_dir))


# Approximate, sampled and learned reports.

def approx_distinct_customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_region(sales(spark, data_dir))


def approx_daily_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_distinct_customers(sales(spark, data_dir))


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(sales(spark, data_dir))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_products(sales(spark, data_dir))


def sampled_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sampled_category_revenue(sales(spark, data_dir))


def customer_kmeans_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.customer_kmeans_segments(sales(spark, data_dir))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.product_recommendations(sales(spark, data_dir))


def daily_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.daily_revenue_forecast(sales(spark, data_dir))


def store_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and sale day."""
    return revenue.store_daily_revenue(sales(spark, data_dir))


def store_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of a store's monthly revenue."""
    return revenue.store_category_mix(sales(spark, data_dir))


def monthly_revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as reported at its close and as known now."""
    return restatement.monthly_revenue_restatement(read_txns(spark, data_dir))


def off_price_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales charged off the price that was in force for their product."""
    return prices.off_price_sales(sales(spark, data_dir))


def price_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods during which each product kept one price."""
    return prices.price_periods(sales(spark, data_dir))


def trace_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return with the purchase that it refunds."""
    return returns.trace_returns(sales(spark, data_dir))


def misspelt_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare categories, regions and payment modes with the common label that each may misspell."""
    return misspellings.misspelt_labels(read_txns(spark, data_dir))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that customers buy in the same visit."""
    return baskets.products_bought_together(sales(spark, data_dir))


def customer_repurchase_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 30 days."""
    return outlook.customer_repurchase_scores(sales(spark, data_dir))


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units that each product will sell in the next 28 days."""
    return outlook.product_demand_forecast(sales(spark, data_dir))

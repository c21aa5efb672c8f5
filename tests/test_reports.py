"""Each report job against a DuckDB statement of the same report, on real tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tillsight.operators import  products, quality, revenue
from tillsight.plans import reports


def test_sql_jobs_match_duckdb_statements(spark, sf_mid):
    from tillsight.operators import sql_reports

    assert_same_rows(reports.query_sales_sql_job(spark, sf_mid), sf_mid, sql_reports.QUERY_SALES_SQL)
    assert_same_rows(reports.sql_sales_reports_job(spark, sf_mid), sf_mid, sql_reports.SQL_SALES_REPORTS_SQL)


def test_segment_job_writes_summary(spark, sf_small, scratch):
    path = f"{scratch}/summary"
    segments = reports.customer_segments_job(spark, sf_small, summary_path=path)
    stored = {r.segment: r["count"] for r in spark.read.parquet(path).collect()}
    counted = {r.segment: r["count"] for r in segments.groupBy("segment").count().collect()}
    assert stored == counted


def test_flat_history_gives_no_anomaly_and_no_error(spark):
    import datetime as dt
    from decimal import Decimal

    # made-up history: 40 days of identical revenue, then one spike
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=d), Decimal("100.00")) for d in range(40)]
    rows.append((dt.datetime(2024, 2, 10), Decimal("900.00")))
    sales = spark.createDataFrame(rows, "timestamp timestamp, total_amount decimal(23,2)")
    assert revenue.sales_anomaly_days(sales).count() == 0


def test_profile_of_empty_and_null_columns(spark):
    # made-up rows: one column always null, one text column with an empty value
    df = spark.createDataFrame([("a", None), ("", None), ("a", None)], "t string, n int")
    got = {r.column_name: r for r in quality.txns_column_profile(df).collect()}
    assert (got["t"].rows, got["t"].nulls, got["t"].distinct_values, got["t"].min_length, got["t"].max_length) == (3, 0, 2, 0, 1)
    assert (got["n"].rows, got["n"].nulls, got["n"].distinct_values, got["n"].min_length) == (3, 3, 0, None)
    empty = quality.txns_column_profile(spark.createDataFrame([], "t string")).collect()
    assert [(r.rows, r.nulls, r.distinct_values) for r in empty] == [(0, 0, 0)]


def test_reports_from_threads_share_one_stored_table(spark, sf_small):
    from concurrent.futures import ThreadPoolExecutor

    jobs = [reports.revenue_by_category_job, reports.top_customers_job, reports.daily_revenue_job, reports.purchase_frequency_job]
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda job: job(spark, sf_small).count(), jobs))
    assert all(c > 0 for c in counts)


def test_a_replaced_input_file_is_cleaned_again(spark, sf_small, scratch):
    from tillsight.plans.stored import stored_clean_sales

    txns = spark.read.parquet(f"{sf_small}/txns.parquet")
    path = f"{scratch}/txns.parquet"
    txns.write.parquet(path)
    before = stored_clean_sales(spark, scratch)
    rows = before.count()
    assert stored_clean_sales(spark, scratch).inputFiles() == before.inputFiles()
    txns.limit(500).write.mode("overwrite").parquet(path)
    assert stored_clean_sales(spark, scratch).count() <= 500 < rows == before.count()


def test_equal_days_before_a_spike_give_no_anomaly(spark):
    import datetime as dt
    from decimal import Decimal

    from tillsight.operators.revenue import sales_anomaly_days

    days = [(dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=k), Decimal("1343643.31")) for k in range(40)]
    days.append((days[-1][0] + dt.timedelta(days=1), Decimal("9000000.00")))
    sales = spark.createDataFrame(days, "timestamp timestamp, total_amount decimal(23,2)")
    assert sales_anomaly_days(sales).count() == 0

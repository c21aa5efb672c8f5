"""Cleaning, storing and deduplication jobs against DuckDB statements."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_run, normalise
from tillsight.operators import cleaning, dedup
from tillsight.plans import tables
from tillsight.schema import TXNS_COLUMNS

CASES = [
    (tables.drop_incomplete_rows_job, cleaning.DROP_INCOMPLETE_ROWS_SQL),
    (tables.cleaning_audit_job, cleaning.CLEANING_AUDIT_SQL),
    (tables.parse_sale_timestamps_job, cleaning.PARSE_SALE_TIMESTAMPS_SQL),
    (tables.add_total_amount_job, cleaning.ADD_TOTAL_AMOUNT_SQL),
    (tables.clean_sales_job, cleaning.CLEAN_SALES_SQL),
    (tables.store_clean_sales_job, cleaning.CLEAN_SALES_SQL),
    (tables.quarantine_bad_sales_job, cleaning.QUARANTINE_BAD_SALES_SQL),
    (tables.dedup_exact_rows_job, dedup.DEDUP_EXACT_ROWS_SQL),
    (tables.dedup_reexported_sales_job, dedup.DEDUP_REEXPORTED_SALES_SQL),
    (tables.repeated_transaction_report_job, dedup.REPEATED_TRANSACTION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_job_matches_duckdb_statement(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_latest_sale_versions_picks_latest_arrival(spark, sf_mid):
    got = tables.latest_sale_versions_job(spark, sf_mid)
    _, expected = duck_run(
        sf_mid,
        "SELECT transaction_id, max(received_at), arg_max(export_file, (received_at, export_file)) "
        "FROM txns GROUP BY 1",
    )
    assert got.columns == list(TXNS_COLUMNS)
    rows = got.select("transaction_id", "received_at", "export_file").collect()
    assert normalise(rows) == normalise(expected)


def test_store_by_month_round_trips_and_prunes(spark, sf_mid, scratch):
    target = f"{scratch}/by_month"
    back = tables.store_clean_sales_by_month_job(spark, sf_mid, target)
    _, expected = duck_run(
        sf_mid,
        "WITH sales AS (" + cleaning.CLEAN_SALES_SQL + ") SELECT *, strftime(timestamp, '%Y-%m') FROM sales",
    )
    assert normalise(back.collect()) == normalise(expected)
    one = back.filter(F.col("month") == "2024-03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert one.count() == sum(1 for r in expected if r[-1] == "2024-03")


def test_cleaning_keeps_order_of_rules(spark):
    rows = [
        # made-up sale rows for the test
        ("T1", "C1", "P1", "Books", 2, 50, "1/5/2023 7:05", "A", "Cash"),
        ("T2", "C1", "P1", "Books", 1, 58, "01/06/2023 07:05", "A", "Card"),
        ("T3", "C2", "P2", "Games", 1, 10, "junk", "B", "Cash"),
        ("T4", None, "P1", "Books", 1, 50, "1/5/2023 8:00", "A", "Cash"),
        ("T5", "C3", "", "Books", 1, 50, "2/30/2024 9:00", "A", "Cash"),
        ("T6", "C3", "P1", "Books", -1, 10, " 1/5/2023 9:00", "A", "Cash"),
    ]
    rows = [r[:5] + (Decimal(r[5]),) + r[6:] for r in rows]
    df = spark.createDataFrame(
        rows,
        "transaction_id string, customer_id string, product_id string, category string, quantity int, "
        "price decimal(12,2), timestamp string, region string, payment_mode string",
    )
    audit = cleaning.cleaning_audit(df).collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped) == (6, 5, 1)
    cleaned = {r.transaction_id: r for r in cleaning.clean_sales(df).collect()}
    assert set(cleaned) == {"T1", "T2", "T3", "T5", "T6"}
    assert str(cleaned["T2"].timestamp) == "2023-01-06 07:05:00"
    assert cleaned["T3"].timestamp is None and cleaned["T5"].timestamp is None and cleaned["T6"].timestamp is None
    assert float(cleaned["T6"].total_amount) == -10.0


def test_sale_time_edges(spark):
    from tillsight.functions import parse_sale_time

    cases = {
        "1/5/2023 7:05": "2023-01-05 07:05:00",
        "01/06/2023 07:05": "2023-01-06 07:05:00",
        "12/31/2022 23:59": "2022-12-31 23:59:00",
        "2/29/2024 0:00": "2024-02-29 00:00:00",
        "2/29/2023 0:00": None,
        "2/30/2024 10:00": None,
        "13/1/2023 1:00": None,
        "1/1/2023 24:00": None,
        "1/1/2023 1:60": None,
        "1/1/2023 1:5": None,
        "1/1/23 1:05": None,
        "1/1/02023 1:05": None,
        " 1/1/2023 1:05": None,
        "1/1/2023 1:05 ": None,
        "1/1/2023  1:05": None,
        "1/1/2023 1:05:00": None,
        "2023-01-01 01:05:00": None,
        "1/1/2023 1:05 PM": None,
        "": None,
        "N/A": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_sale_time("t").alias("ts")).collect()}
    assert got[None] is None
    for text, want in cases.items():
        assert (None if got[text] is None else got[text].strftime("%Y-%m-%d %H:%M:%S")) == want, text

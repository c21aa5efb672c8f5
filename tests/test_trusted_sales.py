"""Trusted sales, bucketed storage, recovered sale times and restated revenue."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, normalise
from tillsight.functions import match_key
from tillsight.operators import cleaning, restatement
from tillsight.operators.trusted_sales import trusted_sales
from tillsight.plans import ingest, reports, tables
from tillsight.plans.nightly import cleaned_exports
from tillsight.schema import TXNS_SCHEMA
from tillsight.sources.tables import read_export_lines, read_products, read_shoppers, read_txns


def _sources(spark, sf):
    return cleaned_exports(read_txns(spark, sf), read_export_lines(spark, sf)), read_products(spark, sf), read_shoppers(spark, sf)


def test_trusted_sales_match_plain_python(spark, sf_small, scratch):
    sales, products, shoppers = _sources(spark, sf_small)
    rows = [row.asDict() for row in sales.withColumns({f"key_{k}": match_key(k) for k in ("category", "region", "payment_mode")}).collect()]
    spellings = defaultdict(Counter)
    versions = defaultdict(list)
    for row in rows:
        versions[row["transaction_id"]].append(row)
        for kind in ("category", "region", "payment_mode"):
            spellings[kind, row[f"key_{kind}"]][row[kind]] += 1
    canonical = {key: min(found, key=lambda text: (-found[text], text)) for key, found in spellings.items()}

    def order(row):
        date = re.search(r"\d{4}-\d{2}-\d{2}", row["source_file"])
        return date.group() if date else "", row["source_file"], row["total_amount"]

    names = {row.product_id: (row.product_name, row.list_price) for row in products.collect()}
    tiers = {row.customer_id: row.tier for row in shoppers.collect()}
    got = tables.store_trusted_sales_job(spark, sf_small, f"{scratch}/trusted").collect()
    assert sorted(row.transaction_id for row in got) == sorted(versions)
    for row in got:
        best = max(map(order, versions[row.transaction_id]))
        matching = [
            v for v in versions[row.transaction_id]
            if order(v) == best
            and all(canonical[kind, v[f"key_{kind}"]] == row[kind] for kind in ("category", "region", "payment_mode"))
            and all(v[c] == row[c] for c in ("customer_id", "product_id", "quantity", "price", "timestamp", "total_amount", "source_file"))
        ]
        assert matching, row
        assert (row.product_name, row.list_price) == names.get(row.product_id, (None, None))
        assert row.tier == tiers.get(row.customer_id)


def test_storing_trusted_sales_replaces_and_repeated_files_change_nothing(spark, sf_small, scratch):
    target = f"{scratch}/trusted"
    first = normalise(tables.store_trusted_sales_job(spark, sf_small, target).collect())
    assert normalise(tables.store_trusted_sales_job(spark, sf_small, target).collect()) == first
    sales, products, shoppers = _sources(spark, sf_small)
    twice = trusted_sales(sales.union(sales), products, shoppers)
    assert normalise(twice.collect()) == first


def test_bucketed_table_gives_customer_totals_without_a_shuffle(spark, sf_mid, scratch):
    for run in ("first", "second"):
        stored = tables.store_clean_sales_bucketed_job(spark, sf_mid, "test_sales_by_customer", f"{scratch}/{run}")
    assert_same_rows(stored, sf_mid, cleaning.CLEAN_SALES_SQL)
    totals = spark.table("test_sales_by_customer").groupBy("customer_id").agg(F.sum("total_amount"), F.count("*"))
    totals.collect()
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
    again = tables.store_clean_sales_bucketed_job(spark, sf_mid, "test_sales_by_customer", f"{scratch}/second")
    assert_same_rows(again, sf_mid, cleaning.CLEAN_SALES_SQL)
    spark.sql("DROP TABLE test_sales_by_customer")


def test_recovered_times_match_and_keep_readable_ones(spark, sf_mid):
    recovered = tables.recover_sale_times_job(spark, sf_mid)
    assert_same_rows(recovered, sf_mid, cleaning.RECOVER_SALE_TIMES_SQL)
    usual = recovered.withColumn("timestamp", F.when(F.col("time_format") == "M/d/yyyy H:mm", F.col("timestamp")))
    parsed = tables.parse_sale_timestamps_job(spark, sf_mid).where("timestamp IS NOT NULL")
    assert parsed.exceptAll(usual.drop("time_format")).count() == 0


def test_time_format_edges(spark):
    cases = {
        "1/5/2023 7:05": ("2023-01-05 07:05:00", "M/d/yyyy H:mm"),
        "  1/5/2023 7:05\t": ("2023-01-05 07:05:00", "M/d/yyyy H:mm"),
        "1/5/2023 7:05:09": ("2023-01-05 07:05:09", "M/d/yyyy H:mm:ss"),
        "2023-01-05 07:05:09": ("2023-01-05 07:05:09", "yyyy-MM-dd HH:mm:ss"),
        "12/31/99 0:59": ("2099-12-31 00:59:00", "M/d/yy H:mm"),
        "1/5/2023 12:00 am": ("2023-01-05 00:00:00", "M/d/yyyy h:mm a"),
        "1/5/2023 12:30 PM": ("2023-01-05 12:30:00", "M/d/yyyy h:mm a"),
        "1/5/2023 1:30 Pm": ("2023-01-05 13:30:00", "M/d/yyyy h:mm a"),
    }
    unread = [
        "1/5/2023 13:30 PM", "1/5/2023 0:30 AM", "2/30/2024 9:00", "1/5/2023 7:05:60", "2023-1-05 07:05:09", "2023-01-05 7:05:09",
        "1/5/2023 7:5", "at 1/5/2023 7:05", "1/5/2023 7:05 x", "", " ", "N/A", "1/5/2023 24:00", None,
    ]
    rows = spark.createDataFrame([(text, "kept") for text in [*cases, *unread]], "timestamp string, note string")
    read = cleaning.recover_sale_times(rows.withColumn("text", F.col("timestamp")))
    assert read.columns == ["timestamp", "note", "text", "time_format"]
    got = {r.text: (r.timestamp and r.timestamp.strftime("%Y-%m-%d %H:%M:%S"), r.time_format) for r in read.collect()}
    assert got == cases | dict.fromkeys(unread, (None, None))
    either = cleaning.recover_sale_times(spark.createDataFrame([("25/12/2024 9:00",)], "timestamp string"), ["M/d/yyyy H:mm", "d/M/yyyy H:mm"])
    assert either.first().time_format == "d/M/yyyy H:mm"
    with pytest.raises(ValueError, match="unknown letters"):
        cleaning.recover_sale_times(rows, ["M/d/yyyy H:mm z"])


def test_restatement_matches_month_by_month_sql(spark, sf_mid):
    got = reports.monthly_revenue_restatement_job(spark, sf_mid)
    assert_same_rows(got, sf_mid, restatement.MONTHLY_REVENUE_RESTATEMENT_SQL)


def test_restatement_of_late_and_corrected_sales(spark):
    def row(tid, quantity, sold, day, month=1):
        # made-up sale rows for the test, priced 10.00 each
        received = dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)
        return (tid, "C1", "P1", "Books", quantity, Decimal("10.00"), sold, "North", "Cash", "s1/a.csv", received)

    rows = [
        row("T1", 1, "1/10/2024 9:00", 11),
        row("T2", 2, "1/10/2024 9:00", 11),
        row("T2", 5, "1/10/2024 9:00", 2, 2),  # corrected just after January closed
        row("T3", 3, "1/31/2024 9:00", 5, 2),  # late
        row("T4", 4, "1/31/2024 9:00", 12),
        row("T4", 4, "2/1/2024 9:00", 20, 2),  # moved to February before that closed
        row("T5", 7, "1/10/2024 9:00", 11),
        row("T5", 7, "unreadable", 20, 3),  # no longer in any month
        row("T6", 1, "3/10/2024 9:00", 11),
        row("T6", 1, "unreadable", 12),  # never in a month at a close
    ]
    got = {r.month: r for r in restatement.monthly_revenue_restatement(spark.createDataFrame(rows, TXNS_SCHEMA)).collect()}
    values = {month: tuple(float(x) for x in r[1:]) for month, r in got.items()}
    assert values == {"2024-01": (140.0, 90.0, 1.0, 30.0, -80.0), "2024-02": (40.0, 40.0, 0.0, 0.0, 0.0)}


def test_cleaned_lines_are_what_the_incremental_ingest_stores(spark, sf_small, scratch):
    lines = read_export_lines(spark, sf_small)
    stored = ingest.incremental_export_ingest_job(spark, sf_small, f"{scratch}/t")
    assert normalise(stored.collect()) == normalise(ingest.cleaned_lines(lines).collect())


def test_trusted_sales_are_shuffled_once_and_sorted_only_afterwards(spark):
    def row(tid, category, day):
        # made-up sale rows for the test
        sold = dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)
        return (tid, "C1", "P1", category, 1, Decimal("10.00"), sold, "North", "Cash", Decimal("10.00"), f"s1/a_2024-01-0{day}.csv")

    types = "customer_id string, product_id string, category string, quantity int, price decimal(12,2), timestamp timestamp"
    schema = f"transaction_id string, {types}, region string, payment_mode string, total_amount decimal(23,2), source_file string"
    sales = spark.createDataFrame([row("T1", "Books", 1), row("T1", " books", 2), row("T2", "Books", 1), row("T3", "Toys", 1)], schema)
    products = spark.createDataFrame([("P1", "Novel", Decimal("9.00"))], "product_id string, product_name string, list_price decimal(12,2)")
    shoppers = spark.createDataFrame([("C1", "Gold")], "customer_id string, tier string")
    trusted = trusted_sales(sales, F.broadcast(products), F.broadcast(shoppers))
    plan = trusted._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning"):]
    got = {(r.transaction_id, r.category, r.source_file, r.product_name, r.tier) for r in trusted.collect()}
    files = {"T1": "s1/a_2024-01-02.csv", "T2": "s1/a_2024-01-01.csv", "T3": "s1/a_2024-01-01.csv"}
    assert got == {(t, c, files[t], "Novel", "Gold") for t, c in (("T1", "Books"), ("T2", "Books"), ("T3", "Toys"))}

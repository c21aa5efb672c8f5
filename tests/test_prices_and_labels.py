"""Price periods, traced returns, misspelt labels and products bought together."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillsight.operators import baskets, misspellings, prices, returns
from tillsight.plans import reports
from tillsight.schema import WALK_IN


def test_off_price_sales_match_sql(spark, sf_mid):
    assert_same_rows(reports.off_price_sales_job(spark, sf_mid), sf_mid, prices.OFF_PRICE_SALES_SQL)


def test_traced_returns_match_sql(spark, sf_mid):
    assert_same_rows(reports.trace_returns_job(spark, sf_mid), sf_mid, returns.TRACE_RETURNS_SQL)


def test_misspelt_labels_match_sql(spark, sf_mid):
    assert_same_rows(reports.misspelt_labels_job(spark, sf_mid), sf_mid, misspellings.MISSPELT_LABELS_SQL)


def test_price_periods(spark):
    # made-up prices of one product by sale day; the 99 and the last 30 are single odd days
    by_day = {1: 10, 2: 10, 4: 99, 5: 10, 8: 20, 9: 20, 10: 10, 11: 20, 12: 30}
    rows = [("T", "P1", dt.datetime(2024, 5, day, 10), Decimal(price)) for day, price in by_day.items()]
    rows.append(("N", "P1", None, Decimal(5)))
    sales = spark.createDataFrame(rows, "transaction_id string, product_id string, timestamp timestamp, price decimal(12,2)")
    periods = sorted((r.price, r.in_force_since.day, r.last_sold.day) for r in prices.price_periods(sales).collect())
    assert periods == [(10, 1, 5), (20, 8, 12)]
    off = sorted((r.sold_at.day, r.price, r.current_price, r.in_force_since.day) for r in prices.off_price_sales(sales).collect())
    assert off == [(4, 99, 10, 1), (10, 10, 20, 8), (12, 30, 20, 8)]


def test_repeating_purchases_changes_no_traced_return(spark, sf_small):
    sales = reports.sales(spark, sf_small)
    once = returns.trace_returns(sales)
    more = returns.trace_returns(sales.union(sales.where("quantity > 0")))
    assert sorted(map(str, once.collect())) == sorted(map(str, more.collect()))


def _one_slip(a: str, b: str) -> bool:
    letters = set(a + b)
    dropped = {a[:i] + a[i + 1 :] for i in range(len(a))}
    added = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    replaced = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in dropped | added | replaced | swapped


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("ab\U0001f600", max_size=6), min_size=1, max_size=12, unique=True), st.text("ab\U0001f600", max_size=6))
def test_suggestions_match_plain_python(spark, rare, common):
    # made-up labels: one common label among rare ones
    rows = [(common,)] * 400 + [(text,) for text in rare if text != common]
    labels = spark.createDataFrame(rows, "category string")
    got = {r.label: r.suggestion for r in misspellings.misspelt_labels(labels, ["category"]).collect()}
    assert got == {text: common if _one_slip(text, common) else None for text in rare if text != common}


def test_very_long_and_equal_labels(spark):
    long = "shelf " * 5000
    rows = [(" North",)] * 300 + [("NORTH ",), ("Nroth",), (long,), ("",), (None,)] + [("south",)] * 200
    got = {r.label: (r.rows, r.suggestion) for r in misspellings.misspelt_labels(spark.createDataFrame(rows, "region string"), ["region"]).collect()}
    assert got == {"nroth": (1, "north"), long.strip(): (1, None), "": (1, None)}


def _visits(sales):
    found = defaultdict(set)
    for row in sales.where("quantity > 0 AND timestamp IS NOT NULL").collect():
        if row.customer_id != WALK_IN:
            found[row.customer_id, row.timestamp.date()].add(row.product_id)
    return list(found.values())


def test_products_bought_together_match_plain_python(spark, sf_mid):
    sales = reports.sales(spark, sf_mid)
    visits = _visits(sales)
    counts = Counter(
        chosen for products in visits for size in range(2, len(products) + 1) for chosen in itertools.combinations(sorted(products), size)
    )
    want = {chosen: n for chosen, n in counts.items() if n >= 3}
    got = {tuple(r.products): r for r in baskets.products_bought_together(sales).collect()}
    assert {chosen: r.visits for chosen, r in got.items()} == want
    assert all(abs(r.support - r.visits / len(visits)) < 1e-12 for r in got.values())
    repeated = {tuple(r.products): r.visits for r in baskets.products_bought_together(sales.union(sales)).collect()}
    assert repeated == want


def test_planted_sets_are_found(spark):
    # made-up visits: P1, P2 and P3 together on four days, P1 and P4 on two
    days = [dt.datetime(2024, 1, day, 9) for day in range(1, 8)]
    rows = [(f"C{i}", day, p, 1) for i, day in enumerate(days[:4]) for p in ("P1", "P2", "P3")]
    rows += [("C9", day, p, 1) for day in days[5:] for p in ("P1", "P4")] + [(WALK_IN, day, p, 1) for day in days for p in ("P5", "P6")]
    rows += [("C8", day, p, -1) for day in days for p in ("P7", "P8")]
    sales = spark.createDataFrame(rows, "customer_id string, timestamp timestamp, product_id string, quantity int")
    got = {tuple(r.products): (r.visits, r.support) for r in baskets.products_bought_together(sales).collect()}
    assert got == dict.fromkeys([("P1", "P2"), ("P1", "P3"), ("P2", "P3"), ("P1", "P2", "P3")], (4, 4 / 6))
    assert baskets.products_bought_together(sales.where(F.lit(False))).count() == 0

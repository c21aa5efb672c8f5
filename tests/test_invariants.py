"""Laws that hold between reports, on real tables and on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.operators import  revenue
from tillsight.plans.reports import clean_txns


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_revenue_reports_share_one_total(spark, sf_mid):
    sales = clean_txns(spark, sf_mid)
    grand = total(sales, "total_amount")
    assert total(revenue.revenue_by_category(sales), "total_revenue") == grand
    assert total(revenue.daily_revenue(sales), "daily_revenue") == grand
    assert total(revenue.monthly_revenue(sales), "monthly_revenue") == grand
    rollup = revenue.region_category_rollup(sales)
    assert total(rollup.filter("level = 2"), "revenue") == grand
    assert total(rollup.filter("level = 1"), "revenue") == grand
    shares = total(revenue.category_revenue_share(sales), "share")
    assert abs(shares - 1.0) < 1e-9


SCHEMA = (
    "transaction_id string, customer_id string, product_id string, category string, quantity int, "
    "price decimal(12,2), timestamp string, region string, payment_mode string"
)

texts = st.sampled_from(["A", "a", " A", "B", "", None])
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2022, 1, 1), max_value=dt.datetime(2025, 12, 31)).map(
        lambda t: f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}"
    ),
    st.sampled_from(["junk", "2/30/2024 1:00", "1/1/23 1:00", None, ""]),
)
rows = st.lists(
    st.tuples(
        st.sampled_from(["T1", "T2", "T3", None]),
        st.sampled_from(["C1", "C2", "C3", None]),
        st.just("P1"),
        texts,
        st.one_of(st.none(), st.integers(-5, 500)),
        st.one_of(st.none(), st.decimals(min_value=0, max_value=10**6, places=2, allow_nan=False)),
        times,
        texts,
        texts,
    ),
    max_size=40,
)

"""Upsert merging by arrival day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tillsight.functions import utc_date
from tillsight.operators.dedup import latest_sale_versions
from tillsight.plans import upsert


def _first_days(spark, sf, target, n):
    txns = spark.read.parquet(f"{sf}/txns.parquet")
    days = upsert.pending_days(spark, target, txns)[:n]
    return txns.where(F.date_format(utc_date("received_at"), "yyyy-MM-dd") <= days[-1]), days


def test_day_by_day_equals_all_at_once_and_is_idempotent(spark, sf_small, scratch):
    target = f"{scratch}/a"
    txns, days = _first_days(spark, sf_small, target, 12)
    for day in days[:3]:
        upsert.merge_days(spark, target, txns, [day])
    before = normalise(upsert.read_upsert_table(spark, target).collect())
    upsert.merge_days(spark, target, txns, [days[1]])
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == before
    assert upsert.merged_days(spark, target) == days[:3]
    assert upsert.merge_pending_days(spark, target, txns) == 9
    assert upsert.merged_days(spark, target) == days
    expected = normalise(latest_sale_versions(txns).collect())
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == expected
    upsert.merge_days(spark, target, txns, [days[4]])
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == expected
    assert upsert.merged_days(spark, target) == days


def test_stop_keeps_the_days_before_it(spark, sf_small, scratch):
    target = f"{scratch}/d"
    txns, days = _first_days(spark, sf_small, target, 6)
    upsert.merge_days(spark, target, txns, days[:4])
    kept = normalise(upsert.read_upsert_table(spark, target).collect())
    broken = txns.withColumn("region", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        upsert.merge_pending_days(spark, target, broken)
    assert upsert.merged_days(spark, target) == days[:4]
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == kept
    assert upsert.pending_days(spark, target, txns) == days[4:]
    upsert.merge_pending_days(spark, target, txns)
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == normalise(latest_sale_versions(txns).collect())


def test_later_arrival_replaces_earlier(spark, scratch):
    from decimal import Decimal
    import datetime as dt

    schema = (
        "transaction_id string, customer_id string, product_id string, category string, quantity int, "
        "price decimal(12,2), timestamp string, region string, payment_mode string, export_file string, "
        "received_at timestamp"
    )
    t = lambda d, h: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    rows = [
        # made-up sale rows for the test: T1 restated on day 2, T2 re-exported on the same day
        ("T1", "C1", "P1", "Books", 1, Decimal("5.00"), "1/1/2024 9:00", "A", "Cash", "s1/a.csv", t(1, 3)),
        ("T1", "C1", "P1", "Books", 3, Decimal("5.00"), "1/1/2024 9:00", "A", "Cash", "s1/b.csv", t(2, 3)),
        ("T2", "C2", "P2", "Games", 1, Decimal("9.00"), "1/1/2024 9:30", "B", "UPI", "s1/a.csv", t(1, 4)),
        ("T2", "C2", "P2", "Games", 1, Decimal("9.00"), "1/1/2024 9:30", "B", "UPI", "s1/c.csv", t(1, 4)),
        ("T3", "C3", "P3", "Games", 2, Decimal("4.00"), "1/1/2024 9:30", "B", "UPI", "s1/c.csv", None),
    ]
    df = spark.createDataFrame(rows, schema)
    target = f"{scratch}/b"
    assert upsert.merge_pending_days(spark, target, df) == 3
    got = {r.transaction_id: r for r in upsert.read_upsert_table(spark, target).collect()}
    assert got["T1"].quantity == 3 and got["T2"].export_file == "s1/c.csv" and got["T3"].quantity == 2
    assert upsert.merge_pending_days(spark, target, df) == 0


def test_rows_of_a_day_not_yet_listed_are_ignored(spark, sf_small, scratch):
    target = f"{scratch}/c"
    txns, days = _first_days(spark, sf_small, target, 5)
    upsert.merge_days(spark, target, txns, days[:3])
    current = normalise(upsert.read_upsert_table(spark, target).collect())
    # a merge that stopped after writing a part of its day but before listing it
    txns.limit(5).write.parquet(f"{target}/sales/arrival_day={days[3]}")
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == current
    assert upsert.pending_days(spark, target, txns) == days[3:]
    upsert.merge_pending_days(spark, target, txns)
    assert normalise(upsert.read_upsert_table(spark, target).collect()) == normalise(latest_sale_versions(txns).collect())

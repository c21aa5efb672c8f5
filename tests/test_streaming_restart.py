"""Streaming jobs stopped and restarted while more files land lose and repeat nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import normalise
from tillsight.functions import utc_date
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.payments import payment_mode_usage
from tillsight.operators.revenue import daily_revenue
from tillsight.streaming import jobs


def land(txns, landing, days_filter):
    part = txns.withColumn("arrival_day", utc_date("received_at")).filter(days_filter)
    part.write.mode("append").partitionBy("arrival_day").parquet(landing)


def test_restart_with_new_files(spark, sf_small, scratch):
    txns = spark.read.parquet(f"{sf_small}/txns.parquet")
    landing = os.path.join(scratch, "landing")
    cut = F.lit("2024-01-01").cast("date")
    land(txns, landing, F.col("arrival_day") < cut)

    out = {name: (os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt")) for name in ("ingest", "daily", "usage")}

    def run_all():
        stream = jobs.sale_stream(spark, landing, max_files_per_trigger=50)
        jobs.run_to_end(jobs.start_sales_ingest(stream, *out["ingest"]))
        jobs.run_to_end(jobs.start_daily_revenue(jobs.sale_stream(spark, landing, 50), *out["daily"]))
        jobs.run_to_end(jobs.start_payment_mode_usage(jobs.sale_stream(spark, landing, 50), *out["usage"]))

    run_all()
    first = spark.read.parquet(out["ingest"][0]).count()
    assert 0 < first < clean_sales(txns).count()
    land(txns, landing, F.col("arrival_day") >= cut)
    run_all()
    run_all()

    ingested = spark.read.parquet(out["ingest"][0])
    assert normalise(ingested.collect()) == normalise(clean_sales(txns).collect())
    daily = jobs.read_latest(spark, out["daily"][0], ["date"])
    assert normalise(daily.collect()) == normalise(daily_revenue(clean_sales(txns)).collect())
    usage = jobs.read_latest(spark, out["usage"][0], ["region", "payment_mode"])
    assert normalise(usage.collect()) == normalise(payment_mode_usage(clean_sales(txns)).collect())


def test_watermark_drops_rows_after_their_window_closed(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from tillsight.schema import TXNS_SCHEMA

    def row(tid, sale_time, received):
        # made-up sale rows for the test
        return (tid, "C1", "P1", "Books", 1, Decimal("10.00"), sale_time, "North", "Cash", "s1/a.csv", received)

    landing = os.path.join(scratch, "landing")
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    batches = [
        [row("T1", "3/1/2024 10:15", t0), row("T2", "3/1/2024 10:45", t0)],
        [row("T3", "3/3/2024 9:00", t0 + dt.timedelta(days=2))],
        # received over a day after their window's end: T4 is dropped; T5 is in time; T7 isn't sold yet: dropped
        [row("T4", "3/1/2024 10:30", t0 + dt.timedelta(days=3)), row("T5", "3/2/2024 20:00", t0 + dt.timedelta(days=2))],
        [row("T7", "3/1/2034 10:30", t0 + dt.timedelta(days=3))],
        # moves the watermark past every earlier window so they are emitted
        [row("T6", "3/9/2024 9:00", t0 + dt.timedelta(days=8))],
    ]
    table, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TXNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/part={i}")
        jobs.run_to_end(jobs.start_hourly_revenue(jobs.sale_stream(spark, landing, 1), table, ckpt, lateness="1 day"))
    whole, whole_ckpt = os.path.join(scratch, "whole"), os.path.join(scratch, "whole_ckpt")
    jobs.run_to_end(jobs.start_hourly_revenue(jobs.sale_stream(spark, landing, 100), whole, whole_ckpt, lateness="1 day"))
    by_file, at_once = (
        {(str(r.window_start), r.category): (r.sales_rows, str(r.revenue)) for r in spark.read.parquet(path).collect()}
        for path in (table, whole)
    )
    assert by_file == at_once
    got = by_file
    assert got == {
        ("2024-03-01 10:00:00", "Books"): (2, "20.00"),
        ("2024-03-02 20:00:00", "Books"): (1, "10.00"),
        ("2024-03-03 09:00:00", "Books"): (1, "10.00"),
    }


def test_reexported_sales_are_dropped_across_restarts(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from tillsight.schema import TXNS_SCHEMA

    def row(tid, day, region="North", quantity=1):
        # made-up sale rows for the test, received so many days after 1 March
        received = dt.datetime(2024, 3, 1) + dt.timedelta(days=day)
        return (tid, "C1", "P1", "Books", quantity, Decimal("10.00"), "2/1/2024 9:00", region, "Cash", f"s1/{day}.csv", received)

    files = [
        [row("T1", 0), row("T1", 0), row("T2", 0, None)],
        [row("T1", 5), row("T2", 5, None), row("T1", 5, quantity=2)],
        [row("T1", 29), row("T3", 29)],
        [row("T4", 80)],
        [row("T1", 90)],
    ]
    table, checkpoint, landing = (os.path.join(scratch, name) for name in ("kept", "kept_ckpt", "landing"))
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TXNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/part={i}")
        for _ in range(2):
            stream = jobs.sale_stream(spark, landing, 1)
            jobs.run_to_end(jobs.start_reexport_removal(stream, table, checkpoint))
    origin = dt.datetime(2024, 3, 1)
    got = sorted((r.transaction_id, (r.received_at - origin).days, r.quantity) for r in spark.read.parquet(table).collect())
    assert got == [("T1", 0, 1), ("T1", 5, 2), ("T1", 90, 1), ("T2", 0, 1), ("T3", 29, 1), ("T4", 80, 1)]

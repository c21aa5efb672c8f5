"""The nightly batch stores the cleaned table and every report."""

from __future__ import annotations

from tillsight.plans import nightly
from tillsight.plans.reports import clean_txns
from tillsight.operators import revenue
from tests.conftest import normalise


def test_nightly_batch_refreshes_reports(spark, sf_small, scratch):
    txns = spark.read.parquet(f"{sf_small}/txns.parquet")
    lines = spark.read.parquet(f"{sf_small}/export_lines.parquet")
    summary = {r.table_name: r for r in nightly.nightly_sales_batch(spark, txns, lines, scratch).collect()}
    assert set(summary) == {"clean_sales", *nightly.REPORTS}
    clean = spark.read.parquet(summary["clean_sales"].path)
    assert summary["clean_sales"].rows == clean.count() > clean_txns(spark, sf_small).count()
    stored = spark.read.parquet(summary["revenue_by_category"].path)
    assert normalise(stored.collect()) == normalise(revenue.revenue_by_category(clean).collect())

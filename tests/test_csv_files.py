"""A small CSV export read from a real file, cleaned and reported on.

Expected figures are worked out by hand from the rows below.
"""

from __future__ import annotations

import os

import pytest

from tillsight.operators import cleaning, revenue
from tillsight.schema import SALES_SCHEMA
from tillsight.sources.csv_exports import read_sales_csv

# Made-up export for the test: a leading-zero time, a junk time, a negative
# quantity, a missing customer, a quoted empty product and a cut-off line.
EDGE_CSV = """transaction_id,customer_id,product_id,category,quantity,price,timestamp,region,payment_mode
E01,U1,K1,Books,2,50,1/5/2023 7:05,Alpha,Cash
E02,U1,K1,Books,1,58,01/06/2023 07:05,Alpha,Card
E03,U2,K2,Games,3,10,12/31/2022 23:59,Beta,Card
E04,U2,K2,Games,1,10,junk,Beta,Cash
E05,U2,K2,Games,-1,10,2/1/2023 0:00,Beta,Card
E06,,K1,Books,1,50,1/5/2023 8:00,Alpha,Cash
E07,U3,"",Books,1,50,1/5/2023 9:00,Alpha,Cash
E08,U3,K1,Books,1
"""


@pytest.fixture(params=["inferred", "declared"])
def edge_sales(request, spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "edge.csv"), "w") as fh:
        fh.write(EDGE_CSV)
    schema = None if request.param == "inferred" else SALES_SCHEMA
    return read_sales_csv(spark, folder, schema)


def rows(df):
    return [tuple(None if v is None else str(v) for v in r) for r in df.collect()]


def test_audit(edge_sales):
    r = cleaning.cleaning_audit(edge_sales).collect()[0]
    assert (r.rows_before, r.rows_after, r.rows_dropped) == (8, 5, 3)


def test_empty_input_gives_no_rows_and_null_peak(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    sales = cleaning.clean_sales(empty)
    assert revenue.daily_revenue_trend(sales).count() == 0
    assert revenue.peak_daily_revenue(sales).collect()[0].peak_revenue is None
    assert revenue.most_sold_category(sales).count() == 0


def test_csv_ingest_job_writes_table_and_counts(spark, scratch):
    from tillsight.plans.ingest import audit_counts, ingest_sales_csv

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "edge.csv"), "w") as fh:
        fh.write(EDGE_CSV)
    target = os.path.join(scratch, "clean")
    table, audit = ingest_sales_csv(spark, folder, target)
    assert audit_counts(audit) == {"rows_before": 8, "rows_after": 5, "rows_dropped": 3}
    assert table.count() == 5
    assert dict(table.dtypes)["total_amount"] == "decimal(23,2)"
    # a second run replaces the table instead of adding to it
    table, _ = ingest_sales_csv(spark, folder, target)
    assert spark.read.parquet(target).count() == 5

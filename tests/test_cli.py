"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from tillsight.__main__ import jobs, main
from tillsight.schema import SALE_COLUMNS


def test_list_names_every_job(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "revenue_by_category" in listed and "nightly_sales_batch" in listed


def test_run_writes_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "revenue")
    main(["run", "revenue_by_category", "--data", sf_small, "--out", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["category", "total_revenue"] and stored.count() > 0


def test_ingest_cleans_csv_files(spark, scratch, capsys):
    path, out = os.path.join(scratch, "sales.csv"), os.path.join(scratch, "clean")
    # made-up sale rows for the test; the second has no region
    with open(path, "w") as file:
        file.write(",".join(SALE_COLUMNS) + "\n")
        file.write("T1,C1,P1,Books,2,5.50,1/5/2023 7:05,North,Cash\n")
        file.write("T2,C2,P1,Books,1,5.50,1/5/2023 7:06,,Cash\n")
    main(["ingest", "--csv", path, "--out", out])
    assert capsys.readouterr().out.splitlines() == ["rows_before 2", "rows_after 1", "rows_dropped 1"]
    assert [str(row.total_amount) for row in spark.read.parquet(out).collect()] == ["11.00"]

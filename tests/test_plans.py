"""Physical plan shapes: pruned scans, top-k operators, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from tillsight.plans import reports, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))


def test_report_scans_only_its_columns(spark, sf_small):
    schemas = read_schemas(reports.revenue_by_category_job(spark, sf_small))
    assert schemas == ["category:string,total_amount:decimal(23,2)"]


@pytest.mark.parametrize("job", [reports.top_customers_job, reports.most_sold_category_job, reports.approx_top_products_job])
def test_global_top_k_is_a_take_ordered(spark, sf_small, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, sf_small))


@pytest.mark.parametrize(
    "job", [reports.top_payment_modes_job, reports.top_customers_by_region_job, reports.top_products_per_category_job]
)
def test_per_group_top_k_limits_before_shuffle(spark, sf_small, job):
    df = job(spark, sf_small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_cleaning_filter_and_parse_share_one_stage(spark, sf_small):
    text = plan_text(tables.clean_sales_job(spark, sf_small))
    assert "Exchange" not in text
    assert "WholeStageCodegen" in text or "*(" in text


JOBS = [getattr(reports, n) for n in dir(reports) if n.endswith("_job")] + [
    getattr(tables, n) for n in dir(tables) if n.endswith("_job") and not n.startswith(("store", "quarantine"))
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_contents_are_compared_for_repeated_ids_only(spark, sf_small):
    text = plan_text(tables.repeated_transaction_report_job(spark, sf_small))
    # operators are listed from the last to the first: contents are expanded after the join
    assert text.index("Expand") < text.index("Join")

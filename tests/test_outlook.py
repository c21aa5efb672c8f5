"""Forecasts for customers and products, measured on what happened next."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import normalise
from tillsight.functions import utc_date
from tillsight.operators import outlook
from tillsight.plans import reports


def _dated(spark, sf):
    return reports.sales(spark, sf).where("timestamp IS NOT NULL").withColumn("day", utc_date("timestamp"))


def test_buyers_score_higher_than_others(spark, sf_mid):
    sales = _dated(spark, sf_mid)
    scores = outlook.customer_repurchase_scores(sales)
    bought = {r[0] for r in sales.where("day BETWEEN '2024-12-01' AND '2024-12-30'").select("customer_id").distinct().collect()}
    rows = scores.collect()
    assert len(rows) == sales.where("day < '2024-12-01'").select("customer_id").distinct().count()
    yes, no = ([r.score for r in rows if (r.customer_id in bought) is side] for side in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert right >= 0.75 * len(yes) * len(no)
    assert abs(sum(r.score for r in rows) / len(rows) - len(yes) / len(rows)) < 0.2


def test_demand_forecast_beats_the_last_period(spark, sf_mid):
    sales = _dated(spark, sf_mid)
    forecast = {r.product_id: r.forecast_units for r in outlook.product_demand_forecast(sales).collect()}

    def units(first, last):
        rows = sales.where(F.col("day").between(first, last)).groupBy("product_id").agg(F.sum("quantity")).collect()
        return dict(map(tuple, rows))

    sold, before = units("2024-12-01", "2024-12-28"), units("2024-11-03", "2024-11-30")
    errors = [sum(abs(guess.get(p, 0) - sold.get(p, 0)) for p in forecast) for guess in (forecast, before)]
    assert errors[0] < errors[1]
    assert min(forecast.values()) >= 0


def test_the_future_changes_no_result(spark, sf_small):
    sales = _dated(spark, sf_small)
    past = sales.where("day < '2024-12-01'")
    for model in (outlook.customer_repurchase_scores, outlook.product_demand_forecast):
        assert normalise(model(sales).collect()) == normalise(model(past).collect())


def test_scores_after_an_observed_write(spark, sf_small, scratch):
    from tillsight.plans import ingest

    ingest.ingest_sales_exports_job(spark, sf_small, f"{scratch}/observed")
    assert outlook.customer_repurchase_scores(_dated(spark, sf_small)).where("score BETWEEN 0 AND 1").count() > 0


def test_short_histories(spark, sf_small):
    sales = _dated(spark, sf_small)
    new = sales.where("day BETWEEN '2024-11-20' AND '2024-11-30'")
    scores = outlook.customer_repurchase_scores(new).collect()
    assert scores and {r.score for r in scores} == {0.5}
    assert outlook.product_demand_forecast(new).count() == new.select("product_id").distinct().count()
    none = sales.where(F.lit(False))
    assert outlook.customer_repurchase_scores(none).count() == 0
    assert outlook.product_demand_forecast(none).count() == 0

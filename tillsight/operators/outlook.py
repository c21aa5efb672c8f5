"""What customers and products will do next, learned from the past alone.

Both models look back from an earlier day, learn what followed it, and apply
that to ``as_of``. Rows dated from ``as_of`` on are dropped first, so they can't
change a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import materialize
from tillsight.functions import utc_date


def _daily(sales: DataFrame, key: str, as_of: dt.date, *totals: Column) -> DataFrame:
    """One row per key and sale day before ``as_of``, so hot keys shrink in each task."""
    dated = sales.where("timestamp IS NOT NULL").withColumn("day", utc_date("timestamp"))
    return dated.where(F.col("day") < F.lit(as_of)).groupBy(key, "day").agg(*totals)


def _between(first: dt.date, days: int) -> Column:
    """Whether ``day`` is one of the ``days`` from ``first`` on."""
    return (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(first + dt.timedelta(days=days)))


def _habits(cut: dt.date, horizon: int) -> Column:
    """What a customer did before ``cut``, and whether they bought in the ``horizon`` days from it on."""
    before = F.col("day") < F.lit(cut)
    rows = {
        f"rows_{days}": F.coalesce(F.sum(F.when(_between(cut - dt.timedelta(days=days), days), F.col("rows"))), F.lit(0))
        for days in (30, 90, 365)
    }
    return F.struct(
        F.lit(cut).alias("cut"),
        F.max(F.when(before, F.col("day"))).alias("last_purchase"),
        F.min(F.when(before, F.col("day"))).alias("first_purchase"),
        F.count_if(before).alias("days"),
        *[value.alias(name) for name, value in rows.items()],
        F.max(F.when(_between(cut, horizon), 1.0).otherwise(0.0)).alias("label"),
    )


def customer_repurchase_scores(
    sales: DataFrame, as_of: str = "2024-12-01", horizon: int = 30, lessons: int = 6
) -> DataFrame:
    """customer_id, last_purchase, score: the chance of a purchase in the ``horizon`` days from ``as_of`` on.

    A logistic regression on recency, purchase days and rows of the last 30, 90
    and 365 days, learned at the ends of the ``lessons`` periods before
    ``as_of``. Customers without an earlier sale have no row. Without any
    customer to learn from, every score is 0.5.
    """
    as_of = dt.date.fromisoformat(as_of)
    cuts = [as_of - dt.timedelta(days=horizon * n) for n in range(lessons + 1)]
    daily = _daily(sales, "customer_id", as_of, F.count(F.lit(1)).alias("rows"))
    seen = daily.groupBy("customer_id").agg(F.array(*[_habits(cut, horizon) for cut in cuts]).alias("seen"))
    rows = seen.select("customer_id", F.inline("seen")).where("last_purchase IS NOT NULL")
    recency, known = F.datediff("cut", "last_purchase"), F.datediff("cut", "first_purchase")
    features = {
        "recency": F.log1p(recency),
        "known": F.log1p(known),
        "pace": F.log(F.col("days") / (known + 30)),
        "overdue": F.log1p(recency * F.col("days") / (known + 1)),
        **{f"log_{name}": F.log1p(name) for name in ("rows_30", "rows_90", "rows_365")},
    }
    rows = materialize(rows.select("*", *[value.cast("double").alias(name) for name, value in features.items()]))
    past, now = rows.where(F.col("cut") < F.lit(as_of)), rows.where(F.col("cut") == F.lit(as_of))
    if past.isEmpty():
        return now.select("customer_id", "last_purchase", F.lit(0.5).alias("score"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(past)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-3).fit(vectors)
    # the model's formula as a plain expression; with a single outcome in the past, its intercept is infinite
    margin = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients):
        margin += F.col(name) * float(weight)
    return now.select("customer_id", "last_purchase", (1 / (1 + F.exp(-margin))).alias("score"))


#: Units of one sale day count up to this much in the steadier of the two histories.
BULK_UNITS = 20
HISTORIES = (28, 84, 168, 336)
FACTORS = tuple(n / 10 for n in range(3, 16))
YEAR = dt.timedelta(days=364)


def _season(rows_by_day: dict, cut: dt.date, horizon: int) -> dict:
    """For each length of history: how much busier the ``horizon`` days from ``cut`` on are, as a year before.

    Weekdays agree, as a year counts 364 days. Without sales on record for the
    whole of last year's days, a season changes nothing.
    """

    def pace(first: dt.date, days: int) -> float:
        return sum(rows_by_day.get(first + dt.timedelta(days=n), 0) for n in range(days)) / days

    begin, found = min(rows_by_day, default=cut), {}
    for days in HISTORIES:
        last_year = cut - YEAR
        if last_year - dt.timedelta(days=days) >= begin:
            usual = pace(last_year - dt.timedelta(days=days), days)
        else:
            usual = pace(last_year, YEAR.days)
        found[days] = pace(last_year, horizon) / usual if usual and last_year >= begin else 1.0
    return found


def product_demand_forecast(sales: DataFrame, as_of: str = "2024-12-01", horizon: int = 28, lessons: int = 9) -> DataFrame:
    """product_id, forecast_units: units that each product will sell in the ``horizon`` days from ``as_of`` on.

    The forecast carries on a product's average over a past period, times what
    the season did to all sales a year before, times a factor. Period, factor,
    and whether bulk orders count in full, are those whose absolute errors over
    all products were smallest at the ends of the ``lessons`` periods before
    ``as_of``. Returns are subtracted; no forecast is negative. Products
    without an earlier sale have no row.
    """
    as_of = dt.date.fromisoformat(as_of)
    cuts = [as_of - dt.timedelta(days=horizon * n) for n in range(lessons + 1)]
    steady = F.sum(F.least(F.greatest("quantity", F.lit(-BULK_UNITS)), F.lit(BULK_UNITS)))
    totals = (F.sum("quantity").alias("units"), steady.alias("steady"), F.count(F.lit(1)).alias("rows"))
    daily = materialize(_daily(sales, "product_id", as_of, *totals))
    # one row per calendar day
    rows_by_day = dict(map(tuple, daily.groupBy("day").agg(F.sum("rows")).collect()))

    def total(kind: str, first: dt.date, days: int) -> Column:
        return F.coalesce(F.sum(F.when(_between(first, days), F.col(kind))), F.lit(0)).cast("double")

    averages = [(kind, days) for kind in ("units", "steady") for days in HISTORIES]
    at_cut = []
    for cut in cuts:
        season = _season(rows_by_day, cut, horizon)
        carried_on = [
            F.greatest(total(kind, cut - dt.timedelta(days=days), days) * (season[days] * horizon / days), F.lit(0.0))
            for kind, days in averages
        ]
        at_cut.append(
            F.struct(
                F.lit(cut).alias("cut"),
                F.min("day").alias("first_day"),
                total("units", cut, horizon).alias("sold"),
                *[value.alias(f"{kind}_{days}") for value, (kind, days) in zip(carried_on, averages)],
            )
        )
    rows = materialize(
        daily.groupBy("product_id").agg(F.array(*at_cut).alias("seen")).select("product_id", F.inline("seen"))
    )
    options = [(f"{kind}_{days}", factor) for kind, days in averages for factor in FACTORS]
    past = rows.where((F.col("cut") < F.lit(as_of)) & (F.col("first_day") < F.col("cut")))
    errors = past.agg(*[F.sum(F.abs(F.col(name) * factor - F.col("sold"))) for name, factor in options]).first()
    name, factor = min(zip(errors, options), key=lambda found: (found[0] is None, found[0] or 0.0))[1]
    return rows.where(F.col("cut") == F.lit(as_of)).select("product_id", (F.col(name) * factor).alias("forecast_units"))

"""Products that customers buy in the same visit."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import materialize
from tillsight.functions import utc_date
from tillsight.schema import WALK_IN


def visits(sales: DataFrame) -> DataFrame:
    """customer_id, day, products: what a customer bought on a UTC day, without returns and repeats.

    The walk-in account stands for many shoppers and has no visits.
    """
    bought = sales.where((F.col("quantity") > 0) & F.col("timestamp").isNotNull() & (F.col("customer_id") != WALK_IN))
    return bought.groupBy("customer_id", utc_date("timestamp").alias("day")).agg(F.collect_set("product_id").alias("products"))


def products_bought_together(sales: DataFrame, min_visits: int = 3) -> DataFrame:
    """products, visits, support for each set of two or more products that ``min_visits`` visits contain.

    ``support`` is the share of all visits, those with a single product
    included. Sets are mined by FP-growth, which deals the visits by product.
    """
    all_visits = materialize(visits(sales).select("products"))
    count = all_visits.count()
    several = all_visits.where(F.size("products") > 1)
    # half a visit below the limit, so that rounding can't move it
    share = min(1.0, (min_visits - 0.5) / max(several.count(), 1))
    sets = FPGrowth(itemsCol="products", minSupport=share).fit(several).freqItemsets
    return sets.where((F.size("items") > 1) & (F.col("freq") >= min_visits)).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(count)).alias("support")
    )

"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import MONEY

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def line_total(quantity="quantity", price="price", quantity_type=None, price_type=None) -> Column:
    """quantity * price with no rounding, tax or discount.

    An int quantity times a decimal(12,2) price is a decimal(23,2), which holds
    every possible product. When both operands are integral (a CSV read with
    inferred types) the product is computed in bigint so that it cannot wrap.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    if isinstance(quantity_type, _INTEGRAL) and isinstance(price_type, _INTEGRAL):
        return F.try_multiply(q.cast("bigint"), p.cast("bigint"))
    return q * p


def money_sum(c) -> Column:
    """Exact sum of money values as decimal(38,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY)

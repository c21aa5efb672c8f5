"""Row-level predicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def all_present(df: DataFrame, subset=None) -> Column:
    """True when no column of ``subset`` (default: all columns) is null or NaN.

    Empty text and white space are values; only SQL NULL (and NaN in floating
    columns) counts as missing, the same rule as ``DataFrame.na.drop()``.
    """
    names = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name in names:
        c = F.col(name)
        check = c.isNotNull()
        if isinstance(types.get(name), (T.FloatType, T.DoubleType)):
            check = check & ~F.isnan(c)
        checks.append(check)
    return reduce(lambda a, b: a & b, checks, F.lit(True))

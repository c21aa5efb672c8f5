"""Column expressions used by the operators. All are built-in Spark expressions."""

from tillsight.functions.money import line_total, money_sum
from tillsight.functions.rows import all_present
from tillsight.functions.text import csv_fields, match_key, strip_space
from tillsight.functions.time import (
    parse_sale_time,
    parse_time_as,
    sale_time_is_valid,
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
)

__all__ = [
    "all_present",
    "csv_fields",
    "line_total",
    "match_key",
    "money_sum",
    "parse_sale_time",
    "parse_time_as",
    "sale_time_is_valid",
    "strip_space",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_year",
]

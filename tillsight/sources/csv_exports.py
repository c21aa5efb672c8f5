"""CSV exports of the older tills.

An export file arrives as text lines. The landing table keeps one row per
line: ``(file_name, line_no, line)``. Line 1 of every file is its header and
the data lines bind to columns by header name, because some tills write the
nine sale columns in another order.

Parsing follows the CSV conventions of the exports: fields are separated by
commas, a field may be wrapped in double quotes (then it may hold commas and
doubled quotes), a quote left open runs to the end of its line, each line is
one record, empty and ``""`` fields are null, missing trailing fields are
null and extra fields are ignored. Text is never trimmed. ``quantity`` must be
a whole number and ``price`` a decimal number, rounded half up to cents;
anything else reads as null.

Everything is expressed with built-in column functions, so parsing runs in
the JVM inside the scan stage. Data lines of files with the canonical header
bind by position; only the files with another header are joined to their
header positions (see :func:`parse_export_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.text import csv_fields, csv_unquote
from tillsight.schema import PRICE, SALE_COLUMNS, SALES_SCHEMA

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def typed_quantity(text: Column) -> Column:
    """Whole number as int; '2.0', 'two' and out-of-range values give null."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))


def typed_price(text: Column) -> Column:
    """Decimal number rounded half up to cents as decimal(12,2), else null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(PRICE))


def file_headers(lines: DataFrame) -> DataFrame:
    """file_name and ``header``: the unquoted field names of each file's line 1."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(csv_fields("line"), lambda f: F.coalesce(csv_unquote(f), F.lit(""))).alias("header")
    )


CANONICAL_HEADER = ",".join(SALE_COLUMNS)


def reordered_headers(lines: DataFrame) -> DataFrame:
    """file_name and the 1-based position of each sale column, for files whose
    header line is not the canonical one (0 when a name is missing)."""
    headers = file_headers(lines.filter(F.col("line") != CANONICAL_HEADER))
    return headers.select(
        "file_name", *[F.array_position("header", c).cast("int").alias(f"at_{c}") for c in SALE_COLUMNS]
    )


def bind_export_lines(lines: DataFrame, data_only: bool = False) -> DataFrame:
    """Every line with ``file_name``, ``is_data`` and the nine typed sale columns.

    ``is_data`` marks non-blank lines after the header; the sale columns are
    bound by header name as described in :func:`parse_export_lines` and are
    null on other lines. Lines of files with the canonical header bind by
    position; only files whose header differs are joined to their header
    positions, a side with one small row per such file that adaptive
    execution broadcasts when its runtime size allows, so the lines are not
    shuffled. With ``data_only`` only the data lines are returned.
    """
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    data = lines.filter(is_data) if data_only else lines
    data = data.select(
        "file_name", is_data.alias("is_data"), F.when(is_data, csv_fields("line")).alias("fields")
    )
    bound = data.join(reordered_headers(lines), "file_name", "left")
    # One projection per step, so each field is cut out and unquoted once.
    raw = bound.select(
        "file_name",
        "is_data",
        *[
            # position 0: the header lacks this name, so the column is null
            F.try_element_at("fields", F.nullif(F.coalesce(F.col(f"at_{name}"), F.lit(i + 1)), F.lit(0))).alias(name)
            for i, name in enumerate(SALE_COLUMNS)
        ],
    )
    texts = raw.select("file_name", "is_data", *[csv_unquote(name).alias(name) for name in SALE_COLUMNS])
    typed = []
    for f in SALES_SCHEMA.fields:
        value = F.col(f.name)
        if f.name == "quantity":
            value = typed_quantity(value)
        elif f.name == "price":
            value = typed_price(value)
        typed.append(value.cast(f.dataType).alias(f.name))
    return texts.select("file_name", "is_data", *typed)


def parse_export_lines(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """Typed sale rows, one per non-blank data line, columns bound by header name.

    Output: the nine sale columns (``timestamp`` still text), plus
    ``file_name`` when ``keep_file`` is set.
    """
    rows = bind_export_lines(lines, data_only=True)
    extra = ["file_name"] if keep_file else []
    return rows.select(*SALE_COLUMNS, *extra)


def read_sales_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV export files with a header line.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the files and types whole-number prices as int. With a declared
    schema (``SALES_SCHEMA`` for the exports) there is no inference pass, and
    ``enforceSchema=False`` makes Spark check each file's header against the
    schema instead of binding columns silently by position. Empty and ``""``
    fields read as null, short lines are padded with nulls and extra fields are
    dropped. Files from tills that reorder columns go through the landing
    table and :func:`parse_export_lines` instead.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.option("enforceSchema", False).schema(schema)
    return reader.csv(path)


def _field_count(line: Column) -> Column:
    """Fields on a line when commas inside double quotes do not separate.

    Quoted stretches (a quote left open runs to the line end) are removed and
    the remaining commas counted.
    """
    bare = F.regexp_replace(line, r'"[^"]*("|$)', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + F.lit(1)


def export_schema_check(lines: DataFrame, expected=SALE_COLUMNS) -> DataFrame:
    """file_name, header_in_order, header_complete, data_lines, blank_lines,
    short_lines, long_lines for every export file.

    One aggregate per file: the header text travels with the counts, so no
    join is needed.
    """
    data = F.col("line_no") > 1
    blank = F.col("line") == ""
    n = _field_count(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.count_if(data & ~blank).alias("data_lines"),
        F.count_if(data & blank).alias("blank_lines"),
        F.count_if(data & ~blank & (n < len(expected))).alias("short_lines"),
        F.count_if(data & ~blank & (n > len(expected))).alias("long_lines"),
    )
    names = F.transform(csv_fields(F.coalesce("header_line", F.lit(""))), lambda f: F.coalesce(csv_unquote(f), F.lit("")))
    wanted = F.array(*[F.lit(c) for c in expected])
    return per_file.select(
        "file_name",
        F.coalesce(names == wanted, F.lit(False)).alias("header_in_order"),
        F.coalesce(F.array_sort(names) == F.array_sort(wanted), F.lit(False)).alias("header_complete"),
        "data_lines",
        "blank_lines",
        "short_lines",
        "long_lines",
    )

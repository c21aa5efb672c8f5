"""Cleaning sale rows: drop incomplete rows, parse sale times, add line totals.

Cleaning keeps every row that has a value in each column, in the order the
rules apply: the null check first, then parsing. A row whose sale time does
not parse therefore stays, with a null timestamp, and still counts towards
revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import all_present, line_total, parse_sale_time, parse_time_as, strip_space


def drop_incomplete_rows(df: DataFrame, subset=None) -> DataFrame:
    """Keep the rows with no null (or NaN) in any column of ``subset`` (default: all)."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def complete(df: DataFrame, subset=None) -> Column:
    """Predicate form of :func:`drop_incomplete_rows`."""
    return all_present(df, subset)


def cleaning_audit(raw: DataFrame, subset=None) -> DataFrame:
    """One row: rows_before, rows_after and rows_dropped by :func:`drop_incomplete_rows`.

    Both counts come from a single aggregate, so the input is scanned once.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(complete(raw, subset)).alias("rows_after"),
    )
    return counts.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def parse_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the sale time text in ``column`` by a UTC timestamp (null when unreadable)."""
    return df.withColumn(column, parse_sale_time(column))


#: Ways in which tills write sale times, the usual one first.
SALE_TIME_FORMATS = (
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yy H:mm",
    "M/d/yyyy h:mm a",
)


def recover_sale_times(df: DataFrame, formats=SALE_TIME_FORMATS, column: str = "timestamp") -> DataFrame:
    """Read the time text in ``column`` by the first of ``formats`` that fits, and name it in ``time_format``.

    White space around the text is ignored. Text that fits no format, or names
    an impossible date, gives null in both columns. Times that
    :func:`parse_timestamp` reads stay the same as long as the usual format
    comes first.
    """
    tried = [f"_read_as_{i}" for i in range(len(formats))]
    bare = df.withColumn("_bare_time", strip_space(column))
    # a projection of their own, so that each format is tried once per row
    read = bare.withColumns({name: parse_time_as("_bare_time", f) for name, f in zip(tried, formats)})
    fitting = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(f)) for name, f in zip(tried, formats)])
    return read.withColumn(column, F.coalesce(*tried)).withColumn("time_format", fitting).drop("_bare_time", *tried)


def add_total_amount(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Append ``total_amount = quantity * price``, exact, with no rounding."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn(
        "total_amount", line_total(quantity, price, types.get(quantity), types.get(price))
    )


def clean_sales(raw: DataFrame, subset=None) -> DataFrame:
    """Drop incomplete rows, parse sale times and add line totals, in that order."""
    return raw.transform(drop_incomplete_rows, subset).transform(parse_timestamp).transform(add_total_amount)


def quarantine_reason(df: DataFrame, subset=None) -> Column:
    """'incomplete' when a column is null, else 'bad_timestamp' when the sale time
    does not parse, else null for a good row."""
    return F.when(~complete(df, subset), F.lit("incomplete")).when(
        parse_sale_time("timestamp").isNull(), F.lit("bad_timestamp")
    )


def quarantined_rows(raw: DataFrame, subset=None) -> DataFrame:
    """The rows that cleaning would set aside, unchanged, with their ``reason``."""
    return raw.withColumn("reason", quarantine_reason(raw, subset)).filter(F.col("reason").isNotNull())


def good_rows(raw: DataFrame, subset=None) -> DataFrame:
    """Complete rows whose sale time parses, cleaned as by :func:`clean_sales`."""
    return clean_sales(raw, subset).filter(F.col("timestamp").isNotNull())


# The same rules as DuckDB statements over the input table ``txns``,
# used by the tests to check the operators above on real tables.

CLEAN_SALES_SQL = r"""
SELECT * REPLACE (
         CASE WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(timestamp, '%m/%d/%Y %H:%M') END AS timestamp),
       quantity * price AS total_amount
FROM txns
WHERE COLUMNS(*) IS NOT NULL
"""

# Prefix that names the cleaned rows ``sales`` for the report statements.
WITH_CLEAN_SALES = "WITH sales AS (" + CLEAN_SALES_SQL + ")\n"

DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM txns WHERE COLUMNS(*) IS NOT NULL"

CLEANING_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
         AND product_id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
         AND price IS NOT NULL AND timestamp IS NOT NULL AND region IS NOT NULL
         AND payment_mode IS NOT NULL AND export_file IS NOT NULL AND received_at IS NOT NULL) AS rows_after,
       rows_before - rows_after AS rows_dropped
FROM txns
"""

PARSE_SALE_TIMESTAMPS_SQL = r"""
SELECT * REPLACE (
         CASE WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(timestamp, '%m/%d/%Y %H:%M') END AS timestamp)
FROM txns
"""

# Trims with a character list, since DuckDB's own trim takes spaces only.
RECOVER_SALE_TIMES_SQL = r"""
WITH bare AS (
  SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM txns),
read AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M') END AS t1,
    CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
         THEN try_strptime(t, '%m/%d/%Y %H:%M:%S') END AS t2,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS t3,
    CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
         THEN try_strptime(regexp_replace(t, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M') END AS t4,
    CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} [AaPp][Mm]')
         THEN try_strptime(upper(t), '%m/%d/%Y %I:%M %p') END AS t5
  FROM bare)
SELECT transaction_id, customer_id, product_id, category, quantity, price, coalesce(t1, t2, t3, t4, t5) AS timestamp,
       region, payment_mode, export_file, received_at,
       CASE WHEN t1 IS NOT NULL THEN 'M/d/yyyy H:mm' WHEN t2 IS NOT NULL THEN 'M/d/yyyy H:mm:ss'
            WHEN t3 IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN t4 IS NOT NULL THEN 'M/d/yy H:mm'
            WHEN t5 IS NOT NULL THEN 'M/d/yyyy h:mm a' END AS time_format
FROM read
"""

ADD_TOTAL_AMOUNT_SQL = "SELECT *, quantity * price AS total_amount FROM txns"

QUARANTINE_BAD_SALES_SQL = r"""
SELECT * FROM (
  SELECT *,
         CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                OR category IS NULL OR quantity IS NULL OR price IS NULL OR timestamp IS NULL
                OR region IS NULL OR payment_mode IS NULL OR export_file IS NULL
                OR received_at IS NULL THEN 'incomplete'
              WHEN NOT regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                OR try_strptime(timestamp, '%m/%d/%Y %H:%M') IS NULL THEN 'bad_timestamp'
         END AS reason
  FROM txns)
WHERE reason IS NOT NULL
"""

"""Data quality reports over the raw sale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import all_present, parse_sale_time, utc_date
from tillsight.schema import SALE_COLUMNS
from tillsight.sources.csv_exports import bind_export_lines


def txns_column_profile(df: DataFrame) -> DataFrame:
    """column_name, rows, nulls, distinct_values, min_length, max_length per column.

    Each column is profiled by its own two-level aggregate: rows are first
    grouped by the column's value (partially in every task, so only distinct
    values cross the shuffle), then the groups give the row count, the nulls,
    the number of distinct values and the text lengths. Each branch scans a
    single column, so the branches together read the table once; no row is
    multiplied per column as a single multi-distinct aggregate would do.
    Lengths are filled for text columns only.
    """
    parts = []
    for field in df.schema.fields:
        text = isinstance(field.dataType, T.StringType)
        per_value = df.groupBy(F.col(field.name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        length = F.length("v") if text else F.lit(None)
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("v").alias("distinct_values"),
                F.min(length).cast("int").alias("min_length"),
                F.max(length).cast("int").alias("max_length"),
            ).select(F.lit(field.name).alias("column_name"), "rows", "nulls", "distinct_values", "min_length", "max_length")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_arrival_report(txns: DataFrame, late_after_days: int = 1) -> DataFrame:
    """received_date, rows, late_rows, max_lag_days per UTC arrival day.

    lag = arrival date minus sale date (null when the sale time is
    unreadable); a row is late when its lag exceeds ``late_after_days``.
    """
    lag = F.datediff(utc_date("received_at"), utc_date(parse_sale_time("timestamp")))
    return (
        txns.select(utc_date("received_at").alias("received_date"), lag.alias("lag"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


TXNS_COLUMN_PROFILE_SQL = """
SELECT column_name, rows, nulls, distinct_values, min_length, max_length FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"min(length({c}))::INT AS min_length, max(length({c}))::INT AS max_length" if s else
       "NULL::INT AS min_length, NULL::INT AS max_length")
    + " FROM txns"
    for c, s in [
        ("transaction_id", True), ("customer_id", True), ("product_id", True), ("category", True),
        ("quantity", False), ("price", False), ("timestamp", True), ("region", True),
        ("payment_mode", True), ("export_file", True), ("received_at", False),
    ]
) + "\n)"

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT received_date, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_rows, max(lag)::INT AS max_lag_days
FROM (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
         (received_at AT TIME ZONE 'UTC')::DATE -
         (CASE WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
               THEN try_strptime(timestamp, '%m/%d/%Y %H:%M') END)::DATE AS lag
  FROM txns)
GROUP BY 1
"""


def export_file_quality(lines: DataFrame) -> DataFrame:
    """file_name, data_rows, kept_rows, dropped_rows, unparsed_timestamps per export file.

    Rows are read as by :func:`tillsight.sources.csv_exports.parse_export_lines`;
    kept rows have all nine sale columns; unparsed_timestamps counts kept rows
    whose sale time does not parse. Every line takes part in one aggregate
    per file (header and blank lines count nothing), so files with only a
    header report zeros without a second pass over the lines.
    """
    rows = bind_export_lines(lines)
    data = F.col("is_data")
    kept = data & all_present(rows, SALE_COLUMNS)
    per_file = rows.groupBy("file_name").agg(
        F.count_if(data).alias("data_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & parse_sale_time("timestamp").isNull()).alias("unparsed_timestamps"),
    )
    return per_file.select(
        "file_name",
        "data_rows",
        "kept_rows",
        (F.col("data_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "unparsed_timestamps",
    )

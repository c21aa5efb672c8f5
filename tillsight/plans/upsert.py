"""A sales table keyed by transaction_id, kept current by upserting arrival days.

Arrivals come in batches, one per UTC calendar day of ``received_at``. A day's
latest row per id is stored as that day's partition of one Parquet table, and
the day is then added to the list of merged days. Readers take, per id, the row
with the greatest ``(received_at, export_file)`` over the listed days, which is
what applying the days one after another gives, since a later day's rows were
always received later.

A stop before a day is listed leaves the table as it was, and the next run
resumes at the first day not listed. Merging a day again replaces its partition
by an equal one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import fresh_work_path
from tillsight.functions import utc_date
from tillsight.operators.dedup import latest_sale_versions
from tillsight.schema import TXNS_COLUMNS, TXNS_SCHEMA
from tillsight.sources.tables import read_txns

#: The day of rows without an arrival time, which count as the oldest.
UNKNOWN_DAY = "0000-00-00"


def with_arrival_day(arrivals: DataFrame) -> DataFrame:
    """Append ``arrival_day``, the UTC day of ``received_at`` as text."""
    day = F.date_format(utc_date("received_at"), "yyyy-MM-dd")
    return arrivals.withColumn("arrival_day", F.coalesce(day, F.lit(UNKNOWN_DAY)))


def merged_days(spark: SparkSession, target: str) -> list[str]:
    """Arrival days already merged, in order (bounded by the calendar)."""
    try:
        listed = spark.read.schema("day string").parquet(f"{target}/merged_days").distinct().collect()
    except AnalysisException:
        return []
    return sorted(row["day"] for row in listed)


def pending_days(spark: SparkSession, target: str, arrivals: DataFrame) -> list[str]:
    """Arrival days present in ``arrivals`` that aren't merged yet, in order."""
    days = {row["arrival_day"] for row in with_arrival_day(arrivals).select("arrival_day").distinct().collect()}
    return sorted(days - set(merged_days(spark, target)))


def merge_days(spark: SparkSession, target: str, arrivals: DataFrame, days: list[str]) -> None:
    """Upsert the arrivals of ``days`` into the table at ``target``, which is created when absent.

    One job writes all their partitions; a busy day is split over several tasks.
    """
    rows = with_arrival_day(arrivals).where(F.col("arrival_day").isin(days))
    latest = latest_sale_versions(rows, within=["arrival_day"])
    (
        latest.hint("rebalance", "arrival_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_day")
        .parquet(f"{target}/sales")
    )
    listed = spark.createDataFrame([(day,) for day in days], "day string")
    listed.coalesce(1).write.mode("append").parquet(f"{target}/merged_days")


def merge_pending_days(spark: SparkSession, target: str, arrivals: DataFrame) -> int:
    """Merge every pending arrival day and return their number."""
    todo = pending_days(spark, target, arrivals)
    if todo:
        merge_days(spark, target, arrivals, todo)
    return len(todo)


def read_upsert_table(spark: SparkSession, target: str) -> DataFrame:
    """The current contents of the keyed table (created by its first merge)."""
    days = merged_days(spark, target)
    if not days:
        raise FileNotFoundError(f"no merged day under {target}")
    # declared, since inference would read the days as dates
    schema = T.StructType([*TXNS_SCHEMA.fields, T.StructField("arrival_day", T.StringType())])
    stored = spark.read.schema(schema).parquet(f"{target}/sales")
    return latest_sale_versions(stored.where(F.col("arrival_day").isin(days)).select(*TXNS_COLUMNS))


def sales_upsert_merge_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge every arrival day that the keyed table at ``target`` lacks and return the table."""
    target = target or fresh_work_path(spark, "sales_upsert")
    merge_pending_days(spark, target, read_txns(spark, data_dir))
    return read_upsert_table(spark, target)

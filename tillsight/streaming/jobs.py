"""Streaming ingest and running reports.

* :func:`start_sales_ingest` cleans each arriving row and appends it to a
  Parquet table through the file sink, whose commit log makes the output
  exactly-once across restarts.
* :func:`start_daily_revenue` and :func:`start_payment_mode_usage` keep
  running aggregates in the state store (no watermark: a late row still
  updates its own group) and emit the groups each micro-batch changed. The
  updates are written under the micro-batch id, so a replayed micro-batch
  rewrites the same folder; :func:`read_latest` gives the current totals.
* :func:`start_hourly_revenue` aggregates hourly windows of sale time with a
  watermark: a window is emitted once it can't change any more, and rows
  received later than the lateness bound after their window's end are dropped.
* :func:`start_reexport_removal` appends each sale once, though it may be
  exported again, and forgets a sale once a bound has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions import line_total, money_sum, parse_sale_time, utc_date
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.payments import payment_mode_usage
from tillsight.schema import SALE_COLUMNS, TXNS_SCHEMA


def sale_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Sale rows arriving as Parquet files under ``landing``, oldest file first."""
    stream = (
        spark.readStream.schema(TXNS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    # Folders named key=value add partition columns; keep the declared ones only.
    return stream.select(*TXNS_SCHEMA.fieldNames())


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def start_sales_ingest(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every complete arriving row, cleaned, to the Parquet table at ``table``."""
    writer = (
        clean_sales(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, once).start(table)


def _append_updates(result: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch_id={epoch_id}")

    return write


def read_latest(spark: SparkSession, result: str, keys) -> DataFrame:
    """Current value of every group: its update from the latest micro-batch."""
    updates = spark.read.parquet(result)
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[f"latest.{c}" for c in values])


def daily_revenue_stream(stream: DataFrame) -> DataFrame:
    """Running revenue per UTC sale day of the clean rows (null day for unreadable times)."""
    return (
        clean_sales(stream)
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(money_sum("total_amount").alias("daily_revenue"))
    )


def start_daily_revenue(stream: DataFrame, result: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = (
        daily_revenue_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_updates(result))
    )
    return _trigger(writer, once).start()


def start_payment_mode_usage(stream: DataFrame, result: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = (
        payment_mode_usage(clean_sales(stream))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_updates(result))
    )
    return _trigger(writer, once).start()


def hourly_revenue_stream(stream: DataFrame, lateness: str = "1 day", disorder: str = "2 days") -> DataFrame:
    """Revenue and rows per (hour of sale time, category), final once ``lateness`` passed.

    A row counts if it was received at most ``lateness`` after its window's end.
    That depends on the row alone, so the size of micro-batches doesn't matter.
    Rows may reach the stream up to ``disorder`` out of the order in which they
    were received; the watermark waits that much longer. Only complete rows with
    a readable sale time take part, and none dated over an hour after it was
    received, which would close windows too early.
    """
    rows = (
        stream.na.drop()
        .select(
            parse_sale_time("timestamp").alias("sale_time"),
            "category",
            line_total("quantity", "price").alias("amount"),
            "received_at",
        )
        .filter(F.col("sale_time").isNotNull())
    )
    window_end = F.timestamp_seconds((F.floor(F.unix_seconds("sale_time") / 3600) + 1) * 3600)
    in_time = F.col("received_at") <= window_end + F.expr(f"INTERVAL {lateness}")
    rows = rows.filter(in_time & (F.col("sale_time") <= F.col("received_at") + F.expr("INTERVAL 1 hour")))
    return (
        rows.drop("received_at")
        .withWatermark("sale_time", f"{lateness} {disorder}")
        .groupBy(F.window("sale_time", "1 hour"), "category")
        .agg(money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales_rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "category",
            "revenue",
            "sales_rows",
        )
    )


def start_hourly_revenue(
    stream: DataFrame, table: str, checkpoint: str, lateness: str = "1 day", once: bool = True
) -> StreamingQuery:
    writer = (
        hourly_revenue_stream(stream, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once).start(table)


def reexport_removal_stream(stream: DataFrame, bound: str = "30 days") -> DataFrame:
    """The rows of ``stream`` without those exported again within ``bound`` of the one kept.

    Rows are the same sale if their nine sale columns are equal, nulls included; a
    restated sale is another one. The watermark on ``received_at`` bounds the
    state: a sale is forgotten when rows received ``bound`` after its time limit
    have been seen. Rows must reach the stream at most ``bound`` out of order.
    """
    return stream.withWatermark("received_at", bound).dropDuplicatesWithinWatermark(list(SALE_COLUMNS))


def start_reexport_removal(
    stream: DataFrame, table: str, checkpoint: str, bound: str = "30 days", once: bool = True
) -> StreamingQuery:
    """Append each sale to the Parquet table at ``table``, without re-exports within ``bound``."""
    writer = (
        reexport_removal_stream(stream, bound)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once).start(table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input and stop; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

"""Repeated rows: exact copies, re-exports and restated sales.

The same sale can reach the table several times: a file loaded twice (exact
copies), a sale re-exported in a later file (same nine sale columns, other
load columns) or restated with a changed quantity or price (same
transaction_id, other contents). All reductions below are aggregates, so
copies collapse in each task before the shuffle however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.schema import SALE_COLUMNS, TXNS_COLUMNS


def dedup_exact_rows(txns: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls in the same column compare equal."""
    return txns.distinct()


def dedup_reexported_sales(txns: DataFrame) -> DataFrame:
    """One row per distinct nine sale columns, keeping the earliest arrival.

    The kept export_file and received_at are those of the earliest
    received_at; on a tie, the smallest export_file.
    """
    first = F.min(F.struct("received_at", "export_file")).alias("first")
    return txns.groupBy(*SALE_COLUMNS).agg(first).select(
        *SALE_COLUMNS, "first.export_file", "first.received_at"
    )


def latest_sale_versions(txns: DataFrame, within=()) -> DataFrame:
    """The current version of each sale: per transaction_id, the row received last.

    With columns ``within``, a sale has a row for each of their values, and they come last.

    Ties on received_at go to the greatest export_file; rows still tied are
    copies, and the remaining columns decide deterministically.
    """
    others = [c for c in TXNS_COLUMNS if c not in ("transaction_id", "received_at", "export_file")]
    latest = F.max(F.struct("received_at", "export_file", *others)).alias("latest")
    picked = ["transaction_id" if c == "transaction_id" else f"latest.{c}" for c in TXNS_COLUMNS]
    return txns.groupBy("transaction_id", *within).agg(latest).select(*picked, *within)


def repeated_transaction_report(txns: DataFrame) -> DataFrame:
    """transaction_id, rows, versions, files, first_received, last_received for
    every transaction id that occurs more than once.

    versions counts distinct contents of the nine sale columns (nulls equal).
    Ids are counted first, which moves three numbers per id only. The contents
    of the repeated ones, usually few, are then compared; adaptive execution
    splits an id with very many rows in the join.
    """
    repeated = txns.groupBy(F.col("transaction_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).filter(F.col("rows") > 1)
    content = F.struct(*SALE_COLUMNS).alias("content")
    contents = txns.select("transaction_id", content, "export_file")
    return (
        contents.join(repeated, contents["transaction_id"].eqNullSafe(repeated["id"]))
        .groupBy("transaction_id", "rows", "first_received", "last_received")
        .agg(F.count_distinct("content").alias("versions"), F.count_distinct("export_file").alias("files"))
        .select("transaction_id", "rows", "versions", "files", "first_received", "last_received")
    )


DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM txns"

DEDUP_REEXPORTED_SALES_SQL = """
SELECT transaction_id, customer_id, product_id, category, quantity, price, timestamp, region, payment_mode,
       arg_min(export_file, (received_at, export_file)) AS export_file, min(received_at) AS received_at
FROM txns
GROUP BY ALL
"""

REPEATED_TRANSACTION_REPORT_SQL = """
SELECT transaction_id, count(*) AS rows,
       count(DISTINCT (customer_id, product_id, category, quantity, price, timestamp, region, payment_mode))
         AS versions,
       count(DISTINCT export_file) AS files, min(received_at) AS first_received, max(received_at) AS last_received
FROM txns GROUP BY 1 HAVING count(*) > 1
"""

"""Ingest jobs for CSV export files landed as lines.

``ingest_sales_exports`` is the nightly ingest: read every export file with
its header, drop incomplete rows, parse sale times, add line totals and
replace the stored cleaned table. The row counts before and after cleaning
are taken with an :class:`~pyspark.sql.Observation` during the write, so the
input is read once.

``ingest_new_export_files`` is the incremental form: it appends the cleaned
rows of files not yet ingested. Each run writes its rows to a batch folder
named after the set of files it takes, then records those files in a ledger.
The ledger is the commit: readers only see batch folders listed in it, so a
run stopped before its ledger entry leaves nothing visible, and the next run
takes the same files again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.config import fresh_work_path
from tillsight.functions import all_present
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.quality import export_file_quality
from tillsight.schema import SALE_COLUMNS
from tillsight.schema import SALES_SCHEMA
from tillsight.sources.csv_exports import export_schema_check, parse_export_lines, read_sales_csv
from tillsight.sources.store import read_sales, write_sales
from tillsight.sources.tables import read_export_lines


def read_sales_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale rows of every export file, without cleaning."""
    return parse_export_lines(read_export_lines(spark, data_dir))


def export_schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_schema_check(read_export_lines(spark, data_dir))


def export_file_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_file_quality(read_export_lines(spark, data_dir))


def ingest_sales_exports(lines: DataFrame, target: str) -> tuple[DataFrame, Observation]:
    """Clean the export files in ``lines`` and replace the table at ``target``.

    Returns the stored table read back and the observation holding
    ``rows_before``, ``rows_after`` and ``rows_dropped`` (available once the
    write has run, which it has when this returns).
    """
    audit = Observation("ingest_audit")
    parsed = parse_export_lines(lines)
    observed = parsed.observe(
        audit,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(all_present(parsed, SALE_COLUMNS)).alias("rows_after"),
    )
    cleaned = clean_sales(observed, SALE_COLUMNS)
    write_sales(cleaned, target, mode="overwrite")
    return read_sales(lines.sparkSession, target, schema=cleaned.schema), audit


def ingest_sales_csv(spark: SparkSession, csv_path: str, target: str, schema=SALES_SCHEMA) -> tuple[DataFrame, Observation]:
    """The ingest job for CSV files on storage: read with the header and a
    declared schema, drop incomplete rows, parse sale times, add line totals
    and replace the Parquet table at ``target``.

    The files are read once: the row counts before and after dropping come
    from an observation on the same pass that writes the table.
    """
    audit = Observation("csv_ingest_audit")
    raw = read_sales_csv(spark, csv_path, schema)
    observed = raw.observe(
        audit,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(all_present(raw)).alias("rows_after"),
    )
    cleaned = clean_sales(observed)
    write_sales(cleaned, target, mode="overwrite")
    return read_sales(spark, target, schema=cleaned.schema), audit


def audit_counts(audit: Observation) -> dict:
    counts = dict(audit.get)
    counts["rows_dropped"] = counts["rows_before"] - counts["rows_after"]
    return counts


def ingest_sales_exports_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the ingest over every export file and return the stored cleaned table."""
    target = target or fresh_work_path(spark, "exports_clean")
    table, _ = ingest_sales_exports(read_export_lines(spark, data_dir), target)
    return table


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """The clean sale rows of landed export files: nine sale columns, total_amount, source_file."""
    rows = parse_export_lines(lines, keep_file=True)
    return clean_sales(rows, SALE_COLUMNS).select(*SALE_COLUMNS, "total_amount", F.col("file_name").alias("source_file"))


def _ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger_path)
    except AnalysisException:
        return None


def ingest_new_export_files(spark: SparkSession, lines: DataFrame, table_path: str, ledger_path: str) -> int:
    """Append the cleaned rows of files in ``lines`` that the ledger does not list.

    Returns the number of files taken. Rows carry ``source_file``. Re-running
    with no new files changes nothing.
    """
    ledger = _ledger(spark, ledger_path)
    files = lines.select("file_name").distinct()
    if ledger is not None:
        files = files.join(ledger.select("file_name"), "file_name", "left_anti")
    # The batch is named after its files (an aggregate hash), so a retried run
    # over the same files rewrites the same folder.
    summary = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("file_name")).alias("h")).first()
    if summary is None or summary["n"] == 0:
        return 0
    batch = "b" + hashlib.sha256(f"{summary['n']}:{summary['h']}".encode()).hexdigest()[:20]
    new_lines = lines.join(files, "file_name", "left_semi")
    cleaned_lines(new_lines).write.mode("overwrite").parquet(f"{table_path}/batch={batch}")
    files.select("file_name").write.mode("overwrite").parquet(f"{ledger_path}/batch={batch}")
    return int(summary["n"])


def read_ingested_table(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The committed rows of an incrementally ingested table."""
    ledger = _ledger(spark, ledger_path)
    if ledger is None:
        raise FileNotFoundError(f"no committed batches under {ledger_path}")
    committed = ledger.select("batch").distinct()
    table = spark.read.parquet(table_path)
    return table.join(committed, "batch", "left_semi").drop("batch")


def incremental_export_ingest_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Ingest every export file not yet in the table, then return the table.

    Running the job again takes no file twice.
    """
    base = table_path or fresh_work_path(spark, "exports_incremental")
    table, ledger = f"{base}/table", f"{base}/_ledger"
    ingest_new_export_files(spark, read_export_lines(spark, data_dir), table, ledger)
    return read_ingested_table(spark, table, ledger)

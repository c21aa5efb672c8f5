"""Readers and writers: table folders, the stored sales table and CSV exports."""

from tillsight.sources.csv_exports import export_schema_check, parse_export_lines, read_sales_csv
from tillsight.sources.store import read_sales, read_sales_by_month, write_sales, write_sales_by_month
from tillsight.sources.tables import read_export_lines, read_products, read_shoppers, read_table, read_txns, table_path

__all__ = [
    "export_schema_check",
    "parse_export_lines",
    "read_export_lines",
    "read_products",
    "read_sales",
    "read_sales_by_month",
    "read_sales_csv",
    "read_shoppers",
    "read_table",
    "read_txns",
    "table_path",
    "write_sales",
    "write_sales_by_month",
]

"""SQL access to the cleaned sales table and the SQL report job.

The cleaned rows are registered as the temporary view ``sales`` and the
reports are Spark SQL statements over it. Catalyst plans them exactly like
the DataFrame reports: pruned scan, partial aggregation, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.operators.cleaning import WITH_CLEAN_SALES

# UTC calendar month of the sale time, independent of the session time zone.
_SALE_MONTH = "date_format(date_from_unix_date(CAST(floor(unix_seconds(timestamp) / 86400) AS INT)), 'yyyy-MM')"

REGION_TRANSACTIONS = "SELECT region, count(*) AS transactions FROM sales GROUP BY region"

AVERAGE_ORDER_VALUE = """
SELECT 'average_order_value' AS report, region AS label, CAST(NULL AS STRING) AS category,
       CAST(avg(total_amount) AS DECIMAL(38,2)) AS value
FROM sales GROUP BY region
"""

MOST_SOLD_CATEGORY = """
SELECT 'most_sold_category' AS report, category AS label, CAST(NULL AS STRING) AS category,
       CAST(sum(quantity) AS DECIMAL(38,2)) AS value
FROM sales GROUP BY category
ORDER BY sum(quantity) DESC, category ASC
LIMIT 1
"""

MONTHLY_REVENUE = f"""
SELECT 'monthly_revenue' AS report, {_SALE_MONTH} AS label, category,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM sales GROUP BY {_SALE_MONTH}, category
"""


def register_sales(sales: DataFrame, view: str = "sales") -> None:
    """Expose the cleaned rows to SQL under ``view`` for this session."""
    sales.createOrReplaceTempView(view)


def query_sales(sales: DataFrame, sql: str, view: str = "sales") -> DataFrame:
    """Register ``sales`` under ``view`` and run ``sql`` on it."""
    register_sales(sales, view)
    return sales.sparkSession.sql(sql)


def sql_sales_reports(sales: DataFrame) -> DataFrame:
    """report, label, category, value: average order value per region, the most
    sold category and monthly revenue, each from its own SQL statement, stacked."""
    register_sales(sales)
    spark = sales.sparkSession
    parts = [spark.sql(s) for s in (AVERAGE_ORDER_VALUE, MOST_SOLD_CATEGORY, MONTHLY_REVENUE)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


QUERY_SALES_SQL = WITH_CLEAN_SALES + "SELECT region, count(*) AS transactions FROM sales GROUP BY region"

SQL_SALES_REPORTS_SQL = WITH_CLEAN_SALES + """
SELECT 'average_order_value' AS report, region AS label, NULL::VARCHAR AS category,
       round(round(avg(total_amount), 6), 2)::DECIMAL(38,2) AS value
FROM sales GROUP BY region
UNION ALL
(SELECT 'most_sold_category', category, NULL, sum(quantity)::DECIMAL(38,2)
 FROM sales GROUP BY category ORDER BY sum(quantity) DESC, category LIMIT 1)
UNION ALL
SELECT 'monthly_revenue', strftime(timestamp, '%Y-%m'), category, sum(total_amount)::DECIMAL(38,2)
FROM sales GROUP BY 2, 3
"""

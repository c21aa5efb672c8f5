"""Column names, types and formats shared by every job."""

from pyspark.sql import types as T

# The nine fields of a sale row, in export order.
SALE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "price",
    "timestamp",
    "region",
    "payment_mode",
)

# Load metadata that the nightly typed exports add to every sale row.
LOAD_COLUMNS = ("export_file", "received_at")

TXNS_COLUMNS = SALE_COLUMNS + LOAD_COLUMNS

# The account on which sales to shoppers without a card are booked.
WALK_IN = "C0000000000"

# Unit price as exported: cents, up to ten integer digits.
PRICE = T.DecimalType(12, 2)
# quantity (int, at most 10 digits) times PRICE: exact, can never overflow.
LINE_TOTAL = T.DecimalType(23, 2)
# Sums of money over any number of rows.
MONEY = T.DecimalType(38, 2)

# Sale time as written by the tills: month/day/year hour:minute, no zone.
SALE_TIME_FORMAT = "M/d/yyyy H:mm"

SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE),
        T.StructField("timestamp", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
    ]
)

TXNS_SCHEMA = T.StructType(
    list(SALES_SCHEMA.fields)
    + [
        T.StructField("export_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

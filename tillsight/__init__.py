"""tillsight: batch and streaming analytics for point-of-sale exports on Apache Spark.

The library turns raw sale rows (typed nightly exports or raw CSV export lines)
into a cleaned sales table and computes revenue, customer, payment and data
quality reports from it. Every function is a lazy ``DataFrame -> DataFrame``
transformation or a job that reads and writes tables by path; nothing collects
rows to the driver.
"""

__version__ = "0.1.0"

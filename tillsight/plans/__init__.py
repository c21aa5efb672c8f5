"""Runnable jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``. Jobs that store
tables of their own write them under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`tillsight.config`).
"""

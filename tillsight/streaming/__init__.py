"""Structured Streaming jobs over arriving sale rows.

Sale rows land as Parquet files in a landing folder; each job reads that
folder as a stream with the declared ``txns`` schema, keeps its progress and
state in a checkpoint folder and can be stopped and restarted at any point
without losing or repeating rows.
"""

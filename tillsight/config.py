"""Where jobs keep the tables they write for themselves.

Jobs that store intermediate tables (the cleaned sales table that reports
read, streaming checkpoints, merge ledgers) put them under the shared folder
that the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. The setting is read from the session; nothing here falls back to a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
            base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder that every executor can reach "
            "(for example on HDFS or an object store) before running jobs that store tables"
        )
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the application's shared folder."""
    return "/".join([shared_dir(spark), "tillsight", *parts])


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path that later applications with the same ``spark.checkpoint.dir`` find again."""
    # Spark gives each application a folder of its own below the one that is set
    return "/".join([shared_dir(spark).rpartition("/")[0], "tillsight-tables", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with a cut lineage.

    Used before iterative training, which scans its input many times: each
    scan then reads the stored rows instead of recomputing them, and a lost
    executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def set_aside(df, name: str):
    """Store ``df`` as Parquet below the shared folder and return the stored rows.

    For rows that one job reads several times. Unlike those of :func:`materialize`,
    later reads scan only the columns they need, and Spark knows how small the table is.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate tables in the shared folder that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the checkpoint folder and read it back.

    This cuts lineage: a lost executor costs no more than the files' next read,
    and Spark knows the table's real size when it chooses a join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate tables in the shared folder of the cluster, read again so lineage ends there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table that holds it.

    A lost executor then costs only its own running tasks, never the work behind the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

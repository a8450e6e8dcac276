"""Intermediate tables in the session's shared checkpoint folder.

A staged table cuts the lineage: a lost executor costs a re-read of the files,
not a rerun of what made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import scratch_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to a fresh shared folder and read it back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

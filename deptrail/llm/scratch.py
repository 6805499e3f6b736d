"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deptrail.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    The copy survives lost executors, cuts the lineage, and lets several later
    steps read the rows without computing them again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

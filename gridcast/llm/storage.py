"""Intermediate tables written to the shared checkpoint folder.

Writing a table cuts its lineage, so that a lost executor costs a re-read instead of a
recomputation, and lets adaptive execution split hot keys in a later join, which it can only do
when a plain exchange stands on both sides of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.session import work_path


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Tables partitioned by month of occurrence, replaced month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The partition column, yyyy-MM.
MONTH = "occurrence_month"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def in_months(rows: DataFrame, months: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` of these ``months``, or all others; no month of occurrence counts as a month too."""
    wanted = months.select(F.col(MONTH).alias("wanted"))
    return rows.join(wanted, F.col(MONTH).eqNullSafe(F.col("wanted")), how)


def replace_months(rows: DataFrame, months: DataFrame, path: str) -> None:
    """Put ``rows`` in place of all stored rows of ``months``; no other month's files change.

    A month left without rows, which an overwrite by partition can't express, gets an empty file.
    That comes last: until then a moved incident stands in both months, and no failure loses one.
    """
    spark = rows.sparkSession
    emptied = []
    if exists(spark, path):
        spark.catalog.refreshByPath(path)
        stored = in_months(spark.read.schema(rows.schema).parquet(path).select(MONTH), months).distinct()
        # At most one row a month.
        emptied = [r[0] for r in in_months(stored, rows.select(MONTH).distinct(), "left_anti").collect()]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    for month in emptied:
        (rows.drop(MONTH).limit(0).write.mode("overwrite")
         .parquet(f"{path.rstrip('/')}/{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}"))

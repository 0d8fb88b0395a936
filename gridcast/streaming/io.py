"""Stream sources and exactly-once sinks.

Sources read folders of delivered files with a declared schema, optionally a bounded number
of files per micro-batch. Sinks are either Spark's file sink (append-only results) or a
change log written from ``foreachBatch``: micro-batch N goes to ``<root>/micro_batch=N`` with
overwrite, so a micro-batch replayed after a failure rewrites the same folder and nothing is
duplicated. Readers merge a change log back into a table, latest micro-batch first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridcast.sources.tables import SCHEMAS

BATCH_COLUMN = "micro_batch"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that names exactly one table file, usable as a stream source path."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files under ``path`` (a folder or glob) as a table of kind ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def write_micro_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a change log with the micro-batch number that wrote them."""
    ensure_dir(spark, root)
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, IntegerType())])
    return spark.read.schema(full).parquet(root)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row from the latest micro-batch that wrote it."""
    others = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COLUMN)).alias("v"))
    return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in others])


def read_file_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows committed by a file sink (its metadata log hides files of failed attempts)."""
    ensure_dir(spark, path)
    return spark.read.schema(schema).parquet(path)

"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Each is one pass of mergeable sketches (HyperLogLog++, Greenwald-Khanna quantile summaries,
frequent-item counters) combined across tasks, so memory per task stays fixed however many
rows or distinct values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.grid import in_box, with_cells
from gridcast.operators import history as hist
from gridcast.session import keep
from gridcast.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; 5% error is five deviations.
DISTINCT_RSD = 0.01
# Quantile summaries with rank error 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct case numbers per grid cell over every delivered row."""
    raw = read_table(spark, tables_dir, "incidents").where(in_box("latitude", "longitude"))
    return (with_cells(raw).groupBy("cell_id")
            .agg(F.approx_count_distinct("case_number", DISTINCT_RSD).alias("n_cases")))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of each cell's daily offence count."""
    from gridcast.plans.history import training_counts
    tc = training_counts(spark, tables_dir)
    q = F.percentile_approx("crime_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tc.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
              .select("cell_id", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99")))


def approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of first-delivery delay in hours, per occurrence year."""
    first = hist.first_versions(read_table(spark, tables_dir, "incidents"), ["occurred_at", "updated_at"])
    hours = F.expr("timestampdiff(MICROSECOND, occurred_at, updated_at)") / F.lit(3_600_000_000.0)
    d = first.select(F.year("occurred_at").cast("int").alias("year"), hours.alias("h"))
    q = F.percentile_approx("h", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("year").agg(F.count(F.lit(1)).alias("n_incidents"), q.alias("q"))
             .select("year", "n_incidents", F.col("q")[0].alias("p50_hours"),
                     F.col("q")[1].alias("p95_hours"), F.col("q")[2].alias("p99_hours")))


def approx_top_blocks(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Address blocks holding at least ``share`` of current incidents.

    A frequent-items pass with support share/2 (fixed-size counters per task, merged) names
    at most 2/share candidates and misses no block above the support; a second pass counts
    just those candidates exactly. Blocks under ``share`` are then dropped.
    """
    cur = keep(hist.current_history(read_table(spark, tables_dir, "incidents"), columns=["block"]).select("block"))
    n = cur.count()
    if n == 0:
        return spark.createDataFrame([], "block string, est_incidents bigint")
    candidates = cur.stat.freqItems(["block"], support=share / 2).first()[0] or []
    counts = (cur.where(F.col("block").isin(*candidates)).groupBy("block")
                 .agg(F.count(F.lit(1)).alias("est_incidents")))
    return counts.where(F.col("est_incidents") >= F.lit(share * n))

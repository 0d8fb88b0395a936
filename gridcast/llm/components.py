"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import save


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that can be reached from each end of ``links`` (a, b).

    Each pass takes the smallest label among a node's neighbours and then the label of that label,
    so the passes needed grow with the logarithm of the longest path. Labels are written after
    each pass. The pass that changes nothing is the last. Nulls and loops link nothing; repeated
    links count once; without links the result has no rows.
    """
    both = save(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
                .toDF("id", "other"), "links")
    labels = save(both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")), "labels")
    while True:
        near = save(both.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near")),
                    "near")
        lower = save(labels.join(near, "id")
                     .select("id", F.least("component", "near").alias("component"),
                             (F.col("near") < F.col("component")).alias("moved")), "lower")
        jump = lower.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = save(lower.join(jump, "component").select("id", F.col("next").alias("component"), "moved"), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("id", "component")
        labels = labels.drop("moved")

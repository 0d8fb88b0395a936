"""One-hot incident feature table with vocabularies saved for scoring later data."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import day_of_week

CATEGORICAL = ("crime_type", "location_type", "day_of_week")
NUMERIC = ("latitude", "longitude", "hour", "month")
TARGET = "crime_count"

# The columns of an incident that features are made of, a prefix of the order of versions.
SOURCE_COLUMNS = ["incident_id", "latitude", "longitude", "crime_count", "occurred_at", "crime_type", "location_type"]


@dataclass(frozen=True)
class Vocabularies:
    """Sorted distinct values of each categorical column."""

    values: dict

    def to_json(self) -> str:
        return json.dumps(self.values, ensure_ascii=False, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Vocabularies":
        return Vocabularies(json.loads(text))


def feature_input(usable_history: DataFrame) -> DataFrame:
    """Categorical, numeric and target columns of usable incidents (labels already cleaned)."""
    return usable_history.select(
        "incident_id", "crime_type", "location_type",
        day_of_week(F.to_date("occurred_at")).alias("day_of_week"),
        "latitude", "longitude",
        F.hour("occurred_at").cast("int").alias("hour"),
        F.month("occurred_at").cast("int").alias("month"),
        F.col(TARGET).cast("bigint").alias(TARGET))


def fit_vocabularies(features: DataFrame) -> Vocabularies:
    """Distinct non-null values of each categorical column, in code-point order.

    One partially aggregated pass; only the vocabularies, which are as wide as a row of the
    feature table, reach the driver.
    """
    row = features.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL]).first()
    return Vocabularies({c: list(row[c] or []) for c in CATEGORICAL})


def one_hot(col: str, vocabulary) -> F.Column:
    """Indicator array in vocabulary order; NULL or an unseen value gives all zeros."""
    if not vocabulary:
        return F.array().cast("array<int>")
    kind = "string" if isinstance(vocabulary[0], str) else "int"
    known = F.from_json(F.lit(json.dumps(vocabulary, ensure_ascii=False)), f"array<{kind}>")
    return F.transform(known, lambda v: F.coalesce((v == F.col(col)).cast("int"), F.lit(0)))


def encode(features: DataFrame, vocab: Vocabularies) -> DataFrame:
    return features.select(
        "incident_id",
        *[one_hot(c, vocab.values[c]).alias(f"{c}_vec") for c in CATEGORICAL],
        *NUMERIC[:2], "hour", "month", TARGET)

"""Fingerprints: their agreement against the exact generalised Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm.fingerprints import Sampler, likeness, with_fingerprints


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def agreement(sampler, a, b):
    x, y = (sampler.fingerprint(t.encode()) for t in (a, b))
    return sum(x[i:i + 4] == y[i:i + 4] for i in range(0, len(x), 4)) / sampler.samples


def test_agreement_is_the_weighted_similarity():
    draw, sampler = random.Random(5), Sampler(4096)
    for _ in range(8):
        words = [f"w{i}" for i in range(draw.randint(3, 60))]
        a = " ".join(draw.choices(words, k=draw.randint(5, 400)))
        b = " ".join(draw.choices(words, k=draw.randint(5, 400)))
        # Four standard deviations of a share over 4,096 samples.
        assert agreement(sampler, a, b) == pytest.approx(similarity(a, b), abs=0.032)


def test_weights_count_even_for_the_same_words():
    sampler = Sampler(4096)
    assert agreement(sampler, "a " * 3, "a " * 6) == pytest.approx(0.5, abs=0.032)


def test_long_texts_and_forgotten_words():
    many = " ".join(f"word{i}" for i in range(70_000))
    sampler = Sampler(16)
    first = sampler.fingerprint(many.encode())
    assert first == sampler.fingerprint(many.encode()) == Sampler(16).fingerprint(many.encode())


def test_odd_texts_and_other_columns(spark):
    rows = [(1, "x y z", "keep"), (2, "z  y\tx", None), (3, None, "a"), (4, "", "b"), (5, " \n", "c"), (1, "x y z", "keep"), (6, "other", "d")]
    df = spark.createDataFrame(rows, "id long, text string, known string")
    got = with_fingerprints(df, {"text": "mark"})
    assert got.columns == ["id", "known", "mark"]
    found = [(r.id, r.known, r.mark) for r in got.collect()]
    assert sorted((i, k or "") for i, k, _ in found) == sorted((i, k or "") for i, _, k in rows)
    marks = {i: m for i, _, m in found}
    assert marks[1] == marks[2] and marks[3] == marks[4] == marks[5] != marks[6]
    pairs = got.alias("a").join(got.alias("b"), F.lit(True)).select("a.id", F.col("b.id").alias("other"), likeness("a.mark", "b.mark").alias("near"))
    near = {(r.id, r.other): r.near for r in pairs.collect()}
    assert near[1, 2] == 1.0 and near[3, 5] == 1.0 and near[1, 6] < 0.1 and near[1, 3] < 0.1
    assert with_fingerprints(df.limit(0), {"text": "mark"}).collect() == []
    with pytest.raises(ValueError):
        with_fingerprints(df, {"text": "known"})

"""Hard negatives against a search through all rows."""

import numpy as np
import pandas as pd
import pytest

from gridcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force(rows, anchors, k=5, percent=80):
    rows = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, q, label in rows:
        if i in anchors:
            others = sorted((-int(q @ v), j, other) for j, v, other in rows if j != i and len(v) == len(q))
            for p, positive, _ in [o for o in others if o[2] == label][:k]:
                near = [(s, j) for s, j, other in others if other != label and percent * -p <= 100 * -s <= 100 * -p][:k]
                out |= {(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(near, 1)}
    return out


def clustered(count, size=6, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size))
    x = centres[draw.integers(0, 12, count)] + 0.2 * draw.normal(size=(count, size))
    return [(i, v, str(i % 3)) for i, v in enumerate(np.round(x, 2).tolist())]


def test_equals_a_search_through_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 64)
    # Copies of one vector make ties; the rest of the odd rows take no part.
    rows = clustered(900) + [(1000 + i, [1.0] * 6, str(i % 2)) for i in range(150)]
    odd = [(2000, None, "0"), (2010, [0.1] * 5 + [None], "0"), (2020, [0.1] * 5 + [float("nan")], "1"), (2030, [0.5] * 6, None),
           (2040, [0.3, 0.4], "0"), (2041, [0.3, 0.4], "0"), (2042, [0.3, 0.39], "1"), (2050, [], "0")]
    df = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "'x' as id", "1 as score")
    got = [tuple(r) for r in hn.hard_negatives(df, "vec_id % 10 = 0").collect()]
    expected = brute_force(rows + odd, {i for i, _, _ in rows + odd if i % 10 == 0})
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_tree_leaves_out_subtrees_but_no_vector():
    x = np.floor(256 * np.array([v for _, v, _ in clustered(3000)]))
    tree = hn.Tree(float((x * x).sum(axis=1).max()), 2)
    tree.grow(tree.lift(x[::3]))
    leaf, distances = tree.leaves(tree.lift(x))
    tree.learn_ranges(leaf, distances, distances)
    q = x[:40]
    scores = q @ x.T
    high = np.sort(scores, axis=1)[:, [-2]]
    low = np.sort(scores, axis=1)[:, [-40]]
    square = (q * q).sum(axis=1)[:, None] + tree.square
    reached = tree.reached(np.column_stack([q, np.zeros(40)]), np.sqrt(square - 2 * high), np.sqrt(square - 2 * low))
    inside = (scores >= low) & (scores <= high)
    assert reached[np.nonzero(inside)[0], leaf[np.nonzero(inside)[1]]].all()
    assert reached.sum() < 0.5 * 40 * len(np.unique(leaf))


def test_anchors_are_packed_once_however_many_leaves_they_see():
    x = np.floor(256 * np.random.default_rng(5).normal(size=(4000, 24)))
    tree = hn.Tree(float((x * x).sum(axis=1).max()), 2)
    tree.grow(tree.lift(x))
    leaf, distances = tree.leaves(tree.lift(x))
    tree.learn_ranges(leaf, distances, distances)
    anchors = pd.DataFrame({"row": range(300), "id": range(300), "label": "a", "size": 24, "vector": list(x[:300]),
                            "keys": [[0]] * 300, "low": [[float("-inf")]] * 300, "high": [[float("inf")]] * 300})
    packs = pd.concat(hn._routed(tree, 24, False)([anchors]))
    assert sorted(i for pack in packs["anchors"] for i in pack) == list(range(300))
    assert set(packs["leaves"].iloc[0]) == set(leaf) and len(set(leaf)) > 50


def test_no_rows_no_anchors_no_exact_scores(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, "true").collect() == []
    one = spark.createDataFrame([(1, [0.5, 0.5], "a"), (2, [0.5, 0.4], "a")], SCHEMA)
    assert hn.hard_negatives(one, "vec_id > 5").collect() == []
    assert hn.hard_negatives(one, "true").collect() == []
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([(1, [1e6], "a")], SCHEMA), "true")

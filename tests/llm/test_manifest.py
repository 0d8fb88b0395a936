"""The Merkle manifest against a tree built level by level in one place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridcast.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root of ``nodes`` and each node's siblings, bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            siblings[i] += nodes[first:place] + nodes[place + 1:first + fanout]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout,block", [(2, 4), (2, 4096), (3, 9)])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    # Group sizes around the powers of the fanout; keys out of order; a group without a name.
    sizes = {None: 1, "": 2, "a": 37, "b": 16, "z": 9, "é": 5}
    rows = [(i * 7919 % 1000, g) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "k long, g string").withColumn("leaf", merkle.row_hash("g", "k"))
    got = {(r.g, r.k): r for r in merkle.with_proofs(df, "g", "k", fanout=fanout)
           .withColumn("reached", merkle.folded("leaf", "proof")).collect()}
    leaf = lambda g, k: digest("-" if g is None else f"{len(g.encode())}:{g}", f"{len(str(k))}:{k}")
    groups = [(g, sorted(k for k, other in rows if other == g)) for g in sizes]
    trees = [plain_tree([leaf(g, k) for k in keys], fanout) for g, keys in groups]
    root, above = plain_tree([t[0] for t in trees], fanout)
    assert len(got) == len(rows)
    for (g, keys), (subroot, siblings), last in zip(groups, trees, above):
        for k, own in zip(keys, siblings):
            row = got[g, k]
            assert (row.leaf, row.subroot, row.root, row.reached) == (leaf(g, k), subroot, root, root)
            assert "".join(s.before + s.after for s in row.proof) == "".join(own + last)


def test_one_changed_value_leads_elsewhere(spark):
    df = spark.range(20).withColumn("leaf", merkle.row_hash("id"))
    rows = (merkle.with_proofs(df.withColumn("g", F.lit("x")), "g", "id")
            .withColumn("changed", merkle.folded(merkle.row_hash(F.col("id") + 1), "proof")).collect())
    assert all(r.changed != r.root for r in rows)


def test_repeated_rows_null_keys_and_a_single_leaf(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, None)], "k long, g string").withColumn("leaf", merkle.row_hash("k", "g"))
    rows = merkle.with_proofs(df, "g", "k").withColumn("reached", merkle.folded("leaf", "proof")).collect()
    assert len(rows) == 3 and all(r.reached == r.root == r.subroot for r in rows)
    [one] = merkle.with_proofs(df.where("k = 1"), "g", "k").collect()
    assert one.leaf == one.subroot == one.root and one.proof == []


def test_empty_table_and_clashing_names(spark):
    df = spark.createDataFrame([], "k long, g string, leaf string")
    assert merkle.with_proofs(df, "g", "k").collect() == []
    with pytest.raises(ValueError):
        merkle.with_proofs(df.withColumn("root", F.lit(1)), "g", "k")

"""Merkle manifest of a dataset: one root hash, and for each row the hashes that lead to it.

Rows are the leaves of one tree per group; the groups' roots, in order, are the leaves of the tree
that ends in the dataset's root. While a level has several nodes, every ``fanout`` consecutive
ones, the last run possibly fewer, become the hash of their concatenation.

A tree is built from the bottom only. Its leaves are cut into blocks aligned to powers of
``fanout``, and each block hashes its own root. Then blocks exchange as in a butterfly: in each
round, every block gets the roots of the neighbouring groups of blocks from one member of each and
hashes the common parent itself. After the last round each block holds the whole way to the root.
No node has to be sent back down, and no task sees more than a block or ``fanout`` nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import save

#: Most leaves of a block.
BLOCK = 4096
#: A step to the root: the hashes that stand before and after the node among those hashed with it.
PROOF = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256, in lower-case hex, of a row: each value as its UTF-8 byte count, a colon and the
    value as text; null as a hyphen."""
    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by its proof; equal to the manifest's if the leaf is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def levels(nodes: list[str], fanout: int, count: int | None) -> list[list[str]]:
    """All levels from ``nodes`` up: ``count`` more, or until one node is left."""
    out = [nodes]
    while len(out) <= count if count is not None else len(out[-1]) > 1:
        last = out[-1]
        out.append([hashlib.sha256("".join(last[i:i + fanout]).encode()).hexdigest() for i in range(0, len(last), fanout)])
    return out


def _sorted_leaves(table: pa.Table) -> tuple[pa.Table, list[str], int | None]:
    table = table.sort_by("place")
    return table, table["node"].to_pylist(), table["rise"][0].as_py()


def _block_root(fanout: int):
    def run(table: pa.Table) -> pa.Table:
        _, nodes, rise = _sorted_leaves(table)
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "blocks": table["blocks"][:1],
                         "node": [levels(nodes, fanout, rise)[-1][0]]})
    return run


def _leaf_proofs(fanout: int, names: list[str]):
    def run(table: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
        table, nodes, rise = _sorted_leaves(table)
        before, after = [], []
        for level in levels(nodes, fanout, rise)[:-1]:
            width = fanout ** len(before)
            at = range(len(level))
            before.append(np.repeat(np.array(["".join(level[i - i % fanout:i]) for i in at], object), width)[:len(nodes)])
            after.append(np.repeat(np.array(["".join(level[i + 1:i - i % fanout + fanout]) for i in at], object), width)[:len(nodes)])
        for step in block["proof"][0].as_py():
            before.append(np.full(len(nodes), step["before"], object))
            after.append(np.full(len(nodes), step["after"], object))
        steps = [pa.array(np.stack(side, axis=1).ravel() if side else [], pa.string()) for side in (before, after)]
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * len(before), pa.int32()),
                                         pa.StructArray.from_arrays(steps, ["before", "after"]))
        same = {c: pa.array([block[c][0].as_py()] * len(nodes), pa.string()) for c in ("subroot", "root")}
        return pa.table({**{c: table[c] for c in names}, **same, "proof": proof})
    return run


def _placed(leaves: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """``leaves`` (tree, node, ...) with their place in the tree, their block, the tree's number of
    blocks, and how many levels a block rises: NULL, up to its root, if it is the only one."""
    spark = leaves.sparkSession
    width = fanout ** max(1, int(np.log(BLOCK) / np.log(fanout) + 1e-9))
    dealt = save(leaves.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "tree", *order)
                 .sortWithinPartitions("tree", *order)
                 .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ordered_leaves")
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                                           - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    blocks = F.ceil(F.col("total") / width)
    return (dealt.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .withColumn("block", F.floor(F.col("place") / width)).withColumn("blocks", blocks)
            .withColumn("rise", F.when(blocks > 1, F.lit(round(np.log(width) / np.log(fanout))))).drop("part", "row", "shift", "total"))


def _exchange(roots: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, node, proof): each block's way from its own root to its tree's, ``node``."""
    state = save(roots.withColumn("proof", F.array().cast(PROOF)), "block_roots")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        own = F.floor(F.col("block") / width)
        # The groups of blocks under the same parent, and in each the member to ask.
        asked = F.transform(F.sequence(own - own % fanout, own - own % fanout + fanout - 1),
                            lambda g: F.struct(g.alias("group"), (g * width).alias("start"), F.least(F.lit(width), F.col("blocks") - g * width).alias("size")))
        calls = (state.where(F.col("blocks") > width)
                 .select("tree", "block", own.alias("own"), F.inline(F.filter(asked, lambda g: (g["size"] > 0) & (g["group"] != own))))
                 .select("tree", F.col("block").alias("asking"), (F.col("group") < F.col("own")).alias("earlier"), "group",
                         (F.col("start") + F.col("asking") % F.col("size")).alias("block")))
        got = (calls.join(state.select("tree", "block", "node"), ["tree", "block"]).groupBy("tree", F.col("asking").alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("group", "earlier", "node"))).alias("others")))
        side = lambda earlier: F.array_join(F.transform(F.filter("others", lambda o: o["earlier"] == F.lit(earlier)), lambda o: o["node"]), "")
        step = F.struct(F.coalesce(side(True), F.lit("")).alias("before"), F.coalesce(side(False), F.lit("")).alias("after"))
        up = F.col("blocks") > width
        state = save(state.join(got, ["tree", "block"], "left").withColumn("step", step)
                     .select("tree", "block", "blocks",
                             F.when(up, F.sha2(F.concat("step.before", "node", "step.after"), 256)).otherwise(F.col("node")).alias("node"),
                             F.when(up, F.concat("proof", F.array("step"))).otherwise(F.col("proof")).alias("proof")), "exchanged_roots")
        width *= fanout
    return state


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf", fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, the root of the row's group, ``root``, that of the dataset, and
    ``proof``, the steps from ``leaf_col`` to ``root``.

    A group's leaves ascend by ``order_col`` (null first, ties by leaf); groups ascend by their
    value as text, null first, compared as UTF-8 bytes. Repeated rows are leaves of their own.
    A single leaf is its group's root and has no step there. ``rows`` must not have columns named
    like the results. An empty table has no root and gives no rows.
    """
    names = rows.columns
    if clashes := {"subroot", "root", "proof"} & set(names):
        raise ValueError(f"columns exist already: {sorted(clashes)}")
    kept = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                       F.col(order_col).alias("key"), F.col(leaf_col).alias("node"), F.struct(*names).alias("given"))
    by_block = ["tree", "block"]
    root_schema = "tree string, block long, blocks long, node string"
    leaves = save(_placed(save(kept, "leaves"), ["key", "node"], fanout), "placed_leaves")
    blocks = _exchange(leaves.select(*by_block, "blocks", "rise", "place", "node").groupBy(*by_block)
                       .applyInArrow(_block_root(fanout), root_schema), fanout)
    # The groups' roots are the leaves of the last tree, all in the one named "".
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct(F.col("tree").alias("of")).alias("given"))
    tops = save(_placed(tops, ["key"], fanout), "group_roots")
    last = _exchange(tops.groupBy(*by_block).applyInArrow(_block_root(fanout), root_schema), fanout)
    output = f"given {{}}, subroot string, root string, proof {PROOF}"
    ways = (tops.groupBy(*by_block).cogroup(last.select(*by_block, "proof", F.lit("").alias("subroot"), F.col("node").alias("root")).groupBy(*by_block))
            .applyInArrow(_leaf_proofs(fanout, ["given"]), output.format("struct<of: string>")))
    ways = save(ways.select(F.col("given.of").alias("tree"), "root", F.col("proof").alias("last")), "group_proofs")
    full = blocks.join(ways, "tree").select(*by_block, F.col("node").alias("subroot"), "root", F.concat("proof", "last").alias("proof"))
    return (leaves.groupBy(*by_block).cogroup(full.groupBy(*by_block))
            .applyInArrow(_leaf_proofs(fanout, ["given"]), output.format(kept.schema["given"].dataType.simpleString()))
            .select("given.*", "subroot", "root", "proof"))

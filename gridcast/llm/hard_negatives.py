"""Hard negatives of embeddings by exact search in a geometric near-neighbour access tree.

Vectors get one more coordinate that brings them all to the length of the longest; the anchors get
0 there. The inner product with an anchor then depends on the distance alone, so a range of scores
is a ring around the anchor.

Each node of the tree has several split points, and a vector goes to the subtree of the nearest
one. For every split point and every sibling subtree the node knows the least and the greatest
distance between them. By the triangle inequality these bound the distances from an anchor to
whatever the subtree holds, and a subtree whose bounds miss all of the anchor's rings is left out
(Brin, "Near Neighbor Search in Large Metric Spaces", 1995). Leaves are compared in full.

Split points come from a bounded sample; the distances, and the leaves, are those of all rows.

In many dimensions most anchors have to see most leaves. Anchors near each other are therefore packed
together, and a pack is stored once with the list of its leaves, never once for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import save

#: Split points of a node, unless the number of vectors asks for others, and the most of them.
FANOUT, MOST = 16, 64
#: Vectors for which a leaf is meant, in a tree of two levels.
LEAF = 4096
#: Vectors and anchors compared at once.
ROWS, ANCHORS = 2048, 512
#: Sampled vectors per leaf, to choose split points from.
SAMPLED = 16


def matrix(vectors: Iterable, size: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with 0."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def farthest_first(x: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows of ``x``, each the farthest from those before."""
    picked = [0]
    gap = ((x - x[0]) ** 2).sum(axis=1)
    while len(picked) < count and gap.max() > 0:
        picked.append(int(gap.argmax()))
        gap = np.minimum(gap, ((x - x[picked[-1]]) ** 2).sum(axis=1))
    return x[picked]


@dataclass
class Tree:
    """Split points of all nodes, level by level, and the distances from them to sibling subtrees."""

    square: float
    depth: int
    fanout: int = FANOUT
    splits: list[np.ndarray] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt((self.square - (x * x).sum(axis=1)).clip(0))])

    def grow(self, sample: np.ndarray) -> "Tree":
        """Choose the split points from lifted vectors."""
        node = np.zeros(len(sample), np.int64)
        for level in range(self.depth):
            self.splits.append(np.zeros((self.fanout ** level, self.fanout, sample.shape[1])))
            for n in np.unique(node):
                # Where there are too few, the first stands in; nothing goes to its copies.
                points = farthest_first(sample[node == n][:4 * self.fanout], self.fanout)
                self.splits[level][n] = points[0]
                self.splits[level][n, :len(points)] = points
            node, _ = self._descend(sample, node, level)
        return self

    def _descend(self, x: np.ndarray, node: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The child that each lifted vector goes to, and its distances to the node's split points."""
        child, distance = np.zeros(len(x), np.int64), np.zeros((len(x), self.fanout))
        for n in np.unique(node):
            at = np.flatnonzero(node == n)
            points = self.splits[level][n]
            square = (points * points).sum(axis=1) + (x[at] * x[at]).sum(axis=1)[:, None] - 2 * x[at] @ points.T
            distance[at] = np.sqrt(square.clip(0))
            child[at] = n * self.fanout + distance[at].argmin(axis=1)
        return child, distance

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each lifted vector, and its distances to the split points passed on the way."""
        node, distances = np.zeros(len(x), np.int64), []
        for level in range(self.depth):
            node, distance = self._descend(x, node, level)
            distances.append(distance)
        return node, np.concatenate(distances, axis=1)

    def learn_ranges(self, leaf: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Take the least and greatest distances of each leaf's vectors as those of all subtrees above."""
        for level in range(self.depth):
            columns = slice(level * self.fanout, (level + 1) * self.fanout)
            child = leaf // self.fanout ** (self.depth - level - 1)
            low, high = np.full((self.fanout ** (level + 1), self.fanout), np.inf), np.full((self.fanout ** (level + 1), self.fanout), -np.inf)
            np.minimum.at(low, child, near[:, columns])
            np.maximum.at(high, child, far[:, columns])
            self.near.append(low.reshape(-1, self.fanout, self.fanout))
            self.far.append(high.reshape(-1, self.fanout, self.fanout))

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector in one of the rings of each anchor (anchors x leaves).

        ``inner`` and ``outer`` have the rings' finite radii, a row for each anchor.
        """
        slack = 4e-6 * np.sqrt(self.square) + 1e-9
        alive = np.ones((len(anchors), 1), bool)
        for level in range(self.depth):
            below = np.zeros((len(anchors), self.fanout ** (level + 1)), bool)
            for n in range(self.fanout ** level):
                at = np.flatnonzero(alive[:, n])
                if not len(at):
                    continue
                _, distance = self._descend(anchors[at], np.full(len(at), n), level)
                d = distance[:, None, :]
                # A subtree without vectors is infinitely far away.
                least = np.maximum(self.near[level][n] - d, d - self.far[level][n]).max(axis=2)
                most = (d + self.far[level][n]).min(axis=2)
                hit = (least[:, :, None] <= outer[at][:, None] + slack) & (most[:, :, None] >= inner[at][:, None] - slack)
                below[at, n * self.fanout:(n + 1) * self.fanout] = hit.any(axis=2)
            alive = below
        return alive


def _whole(tree: Tree) -> type:
    """The smallest type that holds every component of the vectors."""
    return np.int16 if tree.square < 2 ** 30 else np.int32


def _indexed(tree: Tree, size: int):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaf, _ = tree.leaves(tree.lift(matrix(frame["vector"], size)))
            yield frame.assign(leaf=leaf)
    return run


def _packed(tree: Tree, size: int):
    """One row for each block of a leaf: its ids, labels and vectors, and its ranges of distances."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "row"])
        x = matrix(rows["vector"], size)
        _, distances = tree.leaves(tree.lift(x))
        return pd.DataFrame({"leaf": rows["leaf"].iloc[:1], "size": rows["size"].iloc[:1], "ids": [rows["id"].tolist()], "rows": [rows["row"].tolist()],
                             "labels": [rows["label"].tolist()], "vectors": [x.astype(_whole(tree)).tobytes()],
                             "near": [distances.min(axis=0)], "far": [distances.max(axis=0)]})
    return run


def _routed(tree: Tree, size: int, home: bool):
    """Packs of anchors with the leaves that any of them has to see; with ``home``, only the nearest of each."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f.iloc[i:i + ANCHORS] for f in frames for i in range(0, len(f), ANCHORS)):
            x = matrix(frame["vector"], size)
            flat = np.column_stack([x, np.zeros(len(x))])
            if home:
                reached = tree.leaves(flat)[0][:, None] == np.arange(tree.fanout ** tree.depth)
            else:
                square = (x * x).sum(axis=1)[:, None] + tree.square
                reach = np.sqrt(square - tree.square) * np.sqrt(tree.square)
                low, high = (np.array(frame[c].tolist()) for c in ("low", "high"))
                rings = [np.sqrt((square - 2 * s.clip(-reach, reach)).clip(0)) for s in (high, low)]
                reached = tree.reached(flat, np.where(low <= high, rings[0], np.inf), np.where(low <= high, rings[1], -np.inf))
            for (length,), some in frame.assign(at=np.arange(len(frame))).groupby(["size"]):
                yield pd.DataFrame({"length": [length], "leaves": [np.flatnonzero(reached[some["at"]].any(axis=0))],
                                    "anchors": [some["row"].tolist()], "anchor_ids": [some["id"].tolist()],
                                    "anchor_labels": [some["label"].tolist()], "anchor_vectors": [x[some["at"]].astype(_whole(tree)).tobytes()],
                                    "keys": [np.concatenate(some["keys"].tolist())], "low": [np.concatenate(some["low"].tolist())],
                                    "high": [np.concatenate(some["high"].tolist())]})
    return run


def _compared(kind: type, size: int, same_label: bool, count: int):
    """Of each block, the first ``count`` vectors in each ring of the anchors that see it."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (row for frame in frames for row in frame.itertuples()):
            x, q = (np.frombuffer(v, kind).reshape(len(n), size).astype(np.float64)
                    for v, n in ((block.vectors, block.ids), (block.anchor_vectors, block.anchors)))
            scores = q @ x.T
            keys, low, high = (np.asarray(v).reshape(len(q), -1) for v in (block.keys, block.low, block.high))
            # Most anchors have nothing in most blocks, once their rings are narrow.
            some = ((scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None])).any(axis=1)
            if not some.any():
                continue
            scores, keys, low, high = (v[some] for v in (scores, keys, low, high))
            anchors, ids, labels = (np.asarray(v)[some] for v in (block.anchors, block.anchor_ids, block.anchor_labels))
            usable = (np.asarray(block.labels) == labels[:, None]) == same_label
            usable &= np.asarray(block.ids) != ids[:, None]
            # A number that orders by score, then by place among the sorted ids.
            order = scores * len(x) - np.arange(len(x))
            for ring in range(keys.shape[1]):
                inside = usable & (scores >= low[:, ring, None]) & (scores <= high[:, ring, None])
                ranked = np.where(inside, order, -np.inf)
                first = np.argpartition(-ranked, count - 1, axis=1)[:, :count] if len(x) > count else np.arange(len(x))[None].repeat(len(scores), 0)
                a, b = np.nonzero(np.take_along_axis(inside, first, axis=1))
                b = first[a, b]
                yield pd.DataFrame({"anchor": anchors[a], "key": keys[a, ring], "id": np.asarray(block.ids)[b],
                                    "row": np.asarray(block.rows)[b], "score": scores[a, b].astype(np.int64)})
    return run


def _packs(tree: Tree, size: int, blocks: DataFrame, rings: DataFrame, home: bool) -> DataFrame:
    """The anchors of ``rings``, those near each other together, with the leaves that they have to see."""
    kinds = dict(blocks.dtypes)
    return save(rings.mapInPandas(_routed(tree, size, home), (
        f"length int, leaves array<long>, anchors array<long>, anchor_ids {kinds['ids']}, anchor_labels {kinds['labels']}, "
        "anchor_vectors binary, keys array<long>, low array<double>, high array<double>")), "anchor_packs")


def _search(tree: Tree, size: int, blocks: DataFrame, wanted: DataFrame, packs: int, same_label: bool, count: int) -> DataFrame:
    """(anchor, key, rank, id, row, score): the first ``count`` vectors in each ring of ``wanted``.

    A first look at the leaf nearest to each anchor narrows its rings, a second at all leaves that
    the rings reach decides.
    """
    found = f"anchor long, key long, id {dict(blocks.dtypes)['ids'][6:-1]}, row long, score long"
    first = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id", "row")

    def look(rings: DataFrame, home: bool) -> DataFrame:
        near = rings.repartitionByRange(packs, "leaf", "row").sortWithinPartitions("leaf", "row")
        # As an equation of two columns, the lengths would be the join's key, and all pairs one task's.
        seen = _packs(tree, size, blocks, near, home).join(blocks, F.array_contains("leaves", F.col("leaf")) & (F.col("length") - F.col("size") == 0))
        return (seen.mapInPandas(_compared(_whole(tree), size, same_label, count), found)
                .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count))

    floor = (look(wanted, True).where(F.col("rank") == count).groupBy("anchor")
             .agg(F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("floor")))
    narrowed = (wanted.join(floor.withColumnRenamed("anchor", "row"), "row", "left")
                .withColumn("low", F.zip_with("keys", "low", lambda key, low: F.greatest(low, F.col("floor")[key].cast("double"))))
                .drop("floor"))
    return save(look(narrowed, False), "ranked_vectors")


def hard_negatives(rows: DataFrame, anchors: Column | str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components x are taken as floor(scale * x),
    a whole number; higher scores come first, ties by smaller id. For each row that fulfils
    ``anchors``, its first ``positives`` other rows of the same label are paired with the first
    ``negatives`` rows of other labels that score at most as high as the positive, and at least
    ``percent`` percent of it. An anchor without such rows has none in the result.

    Rows take no part if id, label, vector or one of its components is null or not finite. Vectors
    are only compared with those of their length. Rows of the same id count one by one, but never
    for each other. Other columns are ignored. Vectors longer than a million, once scaled, are an
    error, as their scores couldn't be compared exactly.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
                          F.coalesce(F.expr(anchors) if isinstance(anchors, str) else anchors, F.lit(False)).alias("is_anchor"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
              .withColumn("vector", whole).withColumn("size", F.size("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = usable.agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max(square).alias("square"), F.count_if("is_anchor").alias("anchors")).first()
    count, size = known["n"], known["size"] or 0
    if (known["square"] or 0) > 1e12:
        raise ValueError("vectors are too long for exact scores")
    tree = Tree(known["square"] or 0.0, 2, int(np.clip(np.ceil(np.sqrt(count / LEAF)), 4, MOST)))
    size_limit = SAMPLED * tree.fanout ** tree.depth
    share = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) <= int(min(1, size_limit / max(count, 1)) * (1 << 30))
    sample = [r[0] for r in usable.where(share).select("vector").limit(2 * size_limit).collect()]
    tree.grow(tree.lift(matrix(sample, size)))
    kinds = dict(usable.dtypes)
    indexed = save(usable.withColumn("row", F.monotonically_increasing_id())
                   .mapInPandas(_indexed(tree, size), f"id {kinds['id']}, label {kinds['label']}, vector array<double>, "
                                "is_anchor boolean, size int, row long, leaf long"), "indexed_vectors")
    parts = indexed.groupBy("leaf", "size").agg(F.ceil(F.count("*") / ROWS).alias("parts"))
    blocks = save(indexed.join(parts, ["leaf", "size"]).groupBy("leaf", "size", F.pmod(F.xxhash64("row"), "parts").alias("part"))
                  .applyInPandas(_packed(tree, size), f"leaf long, size int, ids array<{kinds['id']}>, rows array<long>, labels array<{kinds['label']}>, "
                                 "vectors binary, near array<double>, far array<double>"), "vector_blocks")
    ranges = (blocks.select("leaf", F.posexplode(F.arrays_zip("near", "far")).alias("at", "d")).groupBy("leaf", "at")
              .agg(F.min("d.near").alias("near"), F.max("d.far").alias("far")).orderBy("leaf", "at").toPandas())
    shape = (-1, tree.fanout * tree.depth)
    tree.learn_ranges(ranges["leaf"].to_numpy().reshape(shape)[:, 0], ranges["near"].to_numpy().reshape(shape), ranges["far"].to_numpy().reshape(shape))
    blocks = blocks.drop("near", "far")

    asking = save(indexed.where("is_anchor").select("row", "id", "label", "size", "vector", "leaf"), "anchors")
    packs = max(1, -(-known["anchors"] // ANCHORS))
    nearest = asking.withColumns({"keys": F.array(F.lit(0).cast("long")), "low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    close = _search(tree, size, blocks, nearest, packs, True, positives)
    # The least whole score of at least so many percent; rings are as many for all anchors.
    least = lambda score: F.ceil(score * percent / F.lit(100))
    rings = close.groupBy("anchor").agg(F.collect_list(F.struct("row", "score")).alias("p"))
    fill = lambda values, none: F.concat(values, F.array_repeat(F.lit(none), positives - F.size("p")))
    asked = (asking.join(rings.withColumnRenamed("anchor", "row"), "row")
             .withColumns({"keys": fill(F.transform("p", lambda p: p["row"]), -1),
                           "low": fill(F.transform("p", lambda p: least(p["score"]).cast("double")), 1.0),
                           "high": fill(F.transform("p", lambda p: p["score"].cast("double")), 0.0)}).drop("p"))
    far = _search(tree, size, blocks, asked, packs, False, negatives)
    return (far.select("anchor", "key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(close.select("anchor", F.col("row").alias("key"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "key"])
            .join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

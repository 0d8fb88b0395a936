"""Near-duplicate embeddings by randomly rotated binary codes with stored correction factors.

A unit vector is turned by a random rotation and coded as the signs of its coordinates, together
with its inner product with that sign vector. From these a pair's inner product is estimated
without bias, and a confidence bound tells which pairs have to be computed in full.

Vectors are compared within their label, in tiles of bounded size. Equal vectors count once, with
their number. A label of so many vectors that comparing all would cost more is first split by
groups of sign bits, as many times as it takes for similar vectors to meet.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.storage import save

#: Vectors on either side of a tile.
TILE = 2048
#: Standard deviations by which an estimate may miss; beyond lies less than one pair in 10^8.
SPREAD = 6.0
#: Probability that a pair at the threshold never meets in a split label.
MISS = 1e-7
GROUP = ["label", "size"]
BUCKET = [*GROUP, "number", "key"]


@lru_cache(maxsize=256)
def rotation(size: int, number: int) -> np.ndarray:
    """The random rotation of ``size`` dimensions with that number."""
    q, r = np.linalg.qr(np.random.default_rng(number).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


@lru_cache(maxsize=4096)
def key_plan(count: int, cosine: float) -> tuple[int, int]:
    """Sign bits of a key and the number of keys with which ``count`` vectors are compared cheapest.

    A key costs a vector a tile's width besides the vectors that share it. Without bits there is
    one key, which all share.
    """
    same_sign = 1 - math.acos(cosine) / math.pi
    plans = [(TILE + count, 0, 1)]
    for bits in range(1, 63):
        keys = math.ceil(math.log(MISS) / math.log1p(-same_sign ** bits))
        plans.append((keys * (TILE + count / 2 ** bits), bits, keys))
    return min(plans)[1:]


def unit_rows(column: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    x = np.array(column.tolist(), np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sign_keys(x: np.ndarray, bits: int, keys: int) -> np.ndarray:
    """For each vector its keys, each the signs of ``bits`` rotated coordinates as a number."""
    size, out = x.shape[1], np.zeros((len(x), keys), np.int64)
    for bit in range(bits * keys):
        if bit % size == 0:
            signs = x @ rotation(size, 1 + bit // size) > 0
        out[:, bit // bits] = 2 * out[:, bit // bits] + signs[:, bit % size]
    return out


def candidates(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of unit vectors may have an inner product of ``cosine`` or more, by x's codes.

    With b the sign vector of length 1 and f = <b, x>, <b, y> / f is <x, y> plus an error of mean 0
    and standard deviation sqrt(1 - f^2) / f * sqrt(1 - <x, y>^2) / sqrt(size - 1).
    """
    size = x.shape[1]
    turned = x @ rotation(size, 0)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(axis=1, keepdims=True)
    estimate = codes @ (y @ rotation(size, 0)).T / factor
    off = np.sqrt((1 - factor ** 2).clip(0)) / factor * math.sqrt(1 - cosine ** 2) * min(1, SPREAD / math.sqrt(max(1, size - 1)))
    return estimate + off + 1e-9 >= cosine


def _compare(cosine: float):
    """Of the pairs of a tile: each vector's links, and the smallest id it hangs together with."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        low, high, number = rows["low"].iat[0], rows["high"].iat[0], rows["number"].iat[0]
        left = np.flatnonzero(rows["part"] == low)
        right = np.flatnonzero(rows["part"] == high)
        x = unit_rows(rows["vector"])
        a, b = np.nonzero(candidates(x[left], x[right], cosine))
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        linked = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 65536]], x[b[i:i + 65536]]) >= cosine
                                 for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[linked], b[linked]
        if number and len(a):
            # A pair that met under an earlier key has been counted there.
            keys = np.array(rows["keys"].tolist())[:, :number]
            new = np.concatenate([(keys[a[i:i + 65536]] != keys[b[i:i + 65536]]).all(axis=1) for i in range(0, len(a), 65536)])
            a, b = a[new], b[new]
        copies = rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        out = pd.DataFrame({"id": rows["id"], "links": links.astype(np.int64), "root": rows["id"].to_numpy()[root]})
        return out[links > 0]
    return run


def _keys(cosine: float):
    def run(frames):
        for frame in frames:
            for (count, _), same in frame.groupby(["count", "size"]):
                bits, keys = key_plan(int(count), cosine)
                for at in range(0, len(same), TILE):
                    part = same.iloc[at:at + TILE]
                    yield part.drop(columns="count").assign(keys=list(sign_keys(unit_rows(part["vector"]), bits, keys)))
    return run


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label") -> DataFrame:
    """(id_col, n_links, component_id, kept) for each vector.

    Vectors of one label are linked when their cosine, in double precision, is ``cosine`` or more.
    n_links counts the other vectors linked directly; component_id is the smallest id reachable
    over links, kept marks it. A vector that is null, empty, zero or has null or non-finite
    components links with nothing, nor does one without a label; vectors of different sizes
    aren't linked. Ids must be unique and not null; other columns are ignored.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    text = F.array_join(F.transform("vector", lambda x: x.cast("string")), ",")
    marked = vectors.withColumn("digest", F.when(usable, F.sha2(text, 256)))
    kinds = dict(vectors.dtypes)
    classes = save(marked.where("digest is not null").groupBy("label", "digest")
                   .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector_classes")
    single = save(vectors.join(classes.select("id", "copies"), "id").withColumn("size", F.size("vector")), "single_vectors")
    counts = save(single.groupBy(*GROUP).count(), "label_counts")
    columns = f"label {kinds['label']}, size int, id {kinds['id']}, vector {kinds['vector']}, copies long"
    keyed = save(single.join(counts, GROUP).select(*GROUP, "id", "vector", "copies", "count")
                 .mapInPandas(_keys(cosine), f"{columns}, keys array<long>"), "keyed_vectors")
    bucketed = keyed.select("*", F.posexplode("keys").alias("number", "key"))
    parts = save(bucketed.groupBy(*BUCKET).count().where("count > 1")
                 .select(*BUCKET, F.ceil(F.col("count") / TILE).alias("parts")), "vector_buckets")
    tiles = (bucketed.join(parts, BUCKET).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    found = save(tiles.groupBy(*BUCKET, "low", "high")
                 .applyInPandas(_compare(cosine), f"id {kinds['id']}, links long, root {kinds['id']}"), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("root").alias("a"), F.col("id").alias("b")).where("a <> b").distinct())
    return (marked.select("id", "label", "digest")
            .join(classes.withColumnRenamed("id", "first"), ["label", "digest"], "left")
            .join(links.withColumnRenamed("id", "first"), "first", "left")
            .join(joined.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the embeddings table within each label at cosine 0.93."""
    return embedding_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

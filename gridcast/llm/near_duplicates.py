"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

1. One pass over the texts hashes each document's set of word shingles into a signature, its band
   keys and a digest of the set. Documents with equal sets form a class; only the class's
   smallest id goes on.
2. Documents that share a band key are candidates. A bucket with few pairs has them all compared.
   In a larger one every document is first compared with a central one, which makes most of a
   group of copies one component. What then still lies across components is compared within
   tiles of the bucket, which return only the links that join components.
3. Candidates are first compared by batches of signature values: a pair is dropped once the
   posterior probability that its similarity reaches the threshold falls below ``miss``. The
   survivors are decided on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text, word_hashes
from gridcast.llm.components import components
from gridcast.llm.storage import save

BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
#: Pairs a document of a small bucket has with its fellows, on average, and documents on either side of a tile.
PAIRS, TILE = 8, 1024
#: Shingles whose signature values are computed at once.
CACHED = 1 << 15
#: Signature values compared between two looks at the posterior.
BATCH = 32
_SEEDS = word_hashes.mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
FACTORS = (_SEEDS[:HASHES, None] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (_SEEDS[HASHES:, None] >> np.uint64(32)).astype(np.uint32)
BAND_FACTORS = word_hashes.mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(20)).reshape(BANDS, BAND_ROWS) | np.uint64(1)


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes in rising order, and where they begin. Sorts ``hashes`` in place."""
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[rows[:-1][rows[:-1] < len(hashes)]] = True
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[rows]


def signatures_of(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set of shingle hashes, which begin at ``starts``, the smallest value of each hash function."""
    values = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    # A few documents at once, so that their values stay in a processor's cache for all functions.
    bounds = np.append(starts, len(values))
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(values), CACHED)), len(starts)))
    for a, b in zip(edges[:-1], edges[1:]):
        some = values[bounds[a]:bounds[b]]
        for k in range(HASHES):
            out[a:b, k] = np.minimum.reduceat(some * FACTORS[k] + SHIFTS[k], starts[a:b] - starts[a])
    return out


def _sketches(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches):
            data, bounds = arrow_text.text_bytes(piece.column("text"))
            hashes, rows = word_hashes.word_hashes(data, bounds, fold_case=True)
            runs, rows = word_hashes.shingles(hashes, rows, size)
            sets, bounds = distinct(runs, rows)
            count = np.diff(bounds)
            digest = np.zeros((piece.num_rows, 2), np.uint64)
            signatures = np.zeros((piece.num_rows, HASHES), np.uint32)
            filled = np.flatnonzero(count)
            if len(filled):
                starts = bounds[filled]
                digest[filled, 0] = np.add.reduceat(sets, starts)
                digest[filled, 1] = np.add.reduceat(word_hashes.mix(sets), starts)
                signatures[filled] = signatures_of(sets, starts)
            keys = word_hashes.mix((signatures.reshape(-1, BANDS, BAND_ROWS) * BAND_FACTORS).sum(axis=2, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array(count), arrow_text.binaries(digest.view(np.uint8)),
                arrow_text.lists(keys.view(np.int64).ravel(), np.arange(piece.num_rows + 1) * BANDS, pa.int64()),
                arrow_text.binaries(signatures.astype(np.uint8)),
            ], ["id", "n_shingles", "digest", "bands", "codes"])
    return run


def least_matches(threshold: float, miss: float) -> np.ndarray:
    """For each number of compared values, the fewest matches with which a pair goes on.

    Signature values are kept to 8 bits, so a pair of similarity s agrees in one with probability
    s + (1 - s) / 256. From a uniform prior over s, a pair with fewer matches has a posterior
    probability under ``miss`` of reaching the threshold.
    """
    s = (np.arange(2000) + 0.5) / 2000
    agree = np.log(s + (1 - s) / 256)
    differ = np.log((1 - s) * 255 / 256)
    out = np.zeros(HASHES + 1, np.int64)
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = m * agree + (n - m) * differ
            density = np.exp(density - density.max())
            if density[s >= threshold].sum() / density.sum() >= miss:
                out[n] = m
                break
    return out


def _prune(least: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [arrow_text.text_bytes(batch.column(c).cast(pa.binary()))[0].reshape(-1, HASHES) for c in ("x", "y")]
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, np.int64)
            for n in range(BATCH, HASHES + 1, BATCH):
                columns = slice(n - BATCH, n)
                matches[alive] += (codes[0][alive, columns] == codes[1][alive, columns]).sum(axis=1)
                alive = alive[matches[alive] >= least[n]]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words, A-Z lower-cased; of a shorter text the whole sequence."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} - {()}


def _confirm(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, set()
        for batch in batches:
            keep = []
            texts = (batch.column(c).cast(pa.binary()) for c in ("x", "y"))
            for a, x, y in zip(batch.column("a").to_pylist(), *texts):
                if a != last:
                    last, known = a, shingle_set(x.as_py(), size)
                other = shingle_set(y.as_py(), size)
                common = len(known & other)
                keep.append(100 * common >= percent * (len(known) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, codes: DataFrame, texts: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """The candidate pairs (a, b) whose full sets reach the threshold."""
    kind = pairs.schema["a"].dataType.simpleString()
    likely = save(pairs.join(codes.toDF("a", "x"), "a").join(codes.toDF("b", "y"), "b").select("a", "b", "x", "y")
                  .mapInArrow(_prune(least_matches(percent / 100, miss)), f"a {kind}, b {kind}"), "likely_pairs")
    return save(likely.join(texts.toDF("b", "y"), "b").join(texts.toDF("a", "x"), "a").select("a", "b", "x", "y")
                .mapInArrow(_confirm(size, percent), f"a {kind}, b {kind}"), "links")


def _open_buckets(members: DataFrame) -> DataFrame:
    """Size of each bucket of ``members`` (band, component) and its pairs across components."""
    parts = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    across = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
    return parts.groupBy("band").agg(F.sum("n").alias("n"), across.alias("across")).where("across > 0")


def _join_tile(size: int, percent: int, least: np.ndarray):
    """Links (a, b) that join the components of a tile's documents, the likeliest pairs tried first."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (np.flatnonzero(rows["part"] == rows[side].iat[0]) for side in ("low", "high"))
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, HASHES)
        _, component = np.unique(rows["component"], return_inverse=True)
        found = []
        for i in left.tolist():
            others = right[(component[right] != component[i]) & ((right > i) | (rows["low"].iat[0] != rows["high"].iat[0]))]
            matches = np.zeros(len(others), np.int64)
            for n in range(BATCH, HASHES + 1, BATCH):
                matches += (codes[others, n - BATCH:n] == codes[i, n - BATCH:n]).sum(axis=1)
                others, matches = others[matches >= least[n]], matches[matches >= least[n]]
            found.append(np.stack([matches, np.full(len(others), i), others]))
        found = np.concatenate(found, axis=1)
        root, sets, links, ids = list(range(component.max() + 1)), {}, [], rows["id"].to_numpy()

        def top(c: int) -> int:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        for _, i, j in found[:, np.argsort(-found[0], kind="stable")].T.tolist():
            a, b = top(component[i]), top(component[j])
            if a != b:
                for k in (i, j):
                    if k not in sets:
                        sets[k] = shingle_set(rows["text"].iat[k].encode(), size)
                common = len(sets[i] & sets[j])
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    root[a] = b
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=ids.dtype)
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for each document.

    Two documents are linked when 100 * intersection >= percent * union of their sets of
    ``size``-word shingles, words split at ASCII white space and A-Z lower-cased. component_id is
    the smallest id reachable over links, kept marks it. A text of fewer words has its whole word
    sequence as one shingle; a null, empty or blank text has an empty set and links with nothing.
    Ids must be unique and not null; other columns are ignored. A pair at the threshold shares a
    band key with probability 1 - 3e-6 and survives the signature test with 1 - ``miss`` or more.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = save(docs.mapInArrow(_sketches(size), f"id {kind}, n_shingles long, digest binary, bands array<long>, codes binary"),
                    "sketches")
    classes = save(sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id")), "set_classes")
    keys = save(sketches.join(classes.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band")), "band_keys")
    shared = save(keys.groupBy("band").count().where("count > 1").select("band"), "shared_keys")
    members = save(keys.join(shared, "band"), "members")
    ends = save(members.select("id").distinct(), "candidate_ids")
    codes = save(sketches.select("id", "codes").join(ends, "id"), "candidate_codes")
    # Always by an exchange of both sides: the ids grow with the corpus.
    texts = save(docs.join(ends.hint("merge"), "id"), "candidate_texts")
    sizes = members.groupBy("band").agg(F.count("*").alias("n"))
    few = (F.col("n") - 1) / 2 <= PAIRS
    small = save(members.join(sizes.where(few).select("band"), "band"), "small_buckets")
    large = save(members.join(sizes.where(~few), "band"), "large_buckets")
    # The document with the most company in its buckets is nearest to the middle of a group.
    weights = save(large.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    hubs = save(large.select("band", "id").join(weights, "id").groupBy("band").agg(F.max(F.struct("weight", "id"))["id"].alias("hub")), "hubs")
    pairs = small.toDF("band", "a").join(small.toDF("band", "b"), "band").where("a < b").select("a", "b")
    stars = large.select("band", "id").join(hubs, "band").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    links = _linked(pairs.union(stars).distinct(), codes, texts, size, percent, miss)
    labels = components(links)
    placed = save(large.select("band", "id").join(labels, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")), "placed")
    still = save(_open_buckets(placed).select("band", F.ceil(F.col("n") / TILE).alias("parts")), "open_buckets")
    tiles = (placed.join(still, "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts"))
    more = save(tiles.join(save(codes.join(texts, "id"), "candidates"), "id").groupBy("band", "low", "high")
                .applyInPandas(_join_tile(size, percent, least_matches(percent / 100, miss)), f"a {kind}, b {kind}"), "joining_links")
    if not more.isEmpty():
        labels = components(links.union(more))
    return (sketches.select("id", "n_shingles", "digest")
            .join(classes.withColumnRenamed("id", "first"), "digest", "left")
            .join(labels.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table over four-word shingles at 80 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)

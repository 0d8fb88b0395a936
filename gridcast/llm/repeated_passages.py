"""Removal of passages that stand elsewhere in the corpus, by relative Lempel-Ziv factors.

The corpus is its own reference. Its index is spread over the cluster as blocks by hash, and every
document is parsed against all blocks at once:

1. One pass over the texts picks anchors: of each window of ``length`` words, the run of ANCHOR
   words with the smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so the index takes about one entry for every 14 words. Documents with equal word
   sequences count once, with their number.
2. Windows whose anchor stands once can't repeat. Neighbouring windows with one anchor form a
   stretch, which is looked up whole; where the same stretch stands elsewhere, so do its windows.
3. The stretches left over lie at the ends of what was copied. Their windows are looked up one by
   one, among one copy of each stretch with the same anchor.
4. Each document is parsed greedily: a factor runs as long as what was found copies one passage of
   the reference. The words of all factors are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text, word_hashes
from gridcast.llm.storage import save

#: Words of an anchor.
ANCHOR = 8


def _anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ANCHOR-word runs, and for each window of ``length`` words its anchor's place.

    Of equal runs the first is the anchor.
    """
    runs = word_hashes.span_hashes(hashes, *_spans(len(hashes), ANCHOR))
    windows = sliding_window_view(runs, length - ANCHOR + 1)
    return runs, np.concatenate([windows[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(windows)))
                                 for i in range(0, len(windows), 65536)])


def _spans(count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(max(0, count - size + 1))
    return starts, starts + size


def _index(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches):
            data, bounds = arrow_text.text_bytes(piece.column("text"))
            hashes, rows = word_hashes.word_hashes(data, bounds, fold_case=False)
            raw = data.tobytes()
            digests, anchors = [], []
            for a, b, x, y in zip(rows.tolist(), rows[1:].tolist(), bounds.tolist(), bounds[1:].tolist()):
                digests.append(hashlib.sha256(b" ".join(raw[x:y].split())).digest())
                if b - a >= length:
                    runs, at = _anchors(hashes[a:b], length)
                    anchors.append(runs[np.unique(at)].view(np.int64))
                else:
                    anchors.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array(np.diff(rows)), pa.array(digests, pa.binary()),
                arrow_text.lists(np.concatenate(anchors), np.cumsum([0, *map(len, anchors)]), pa.int64()),
            ], ["id", "n_words", "digest", "anchors"])
    return run


def _stretches(length: int):
    """The stretches of each document whose anchor is among those that repeat."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches):
            data, bounds = arrow_text.text_bytes(piece.column("text"))
            hashes, rows = word_hashes.word_hashes(data, bounds, fold_case=False)
            out = []
            for i, (a, b) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
                runs, at = _anchors(hashes[a:b], length)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                count = np.diff(np.append(first, len(at)))
                anchor = runs[at[first]].view(np.int64)
                known = np.isin(anchor, piece.column("anchors")[i].values.to_numpy())
                first, count = first[known], count[known]
                stretch = word_hashes.span_hashes(hashes[a:b], first, first + count + length - 1).view(np.int64)
                out.append(np.stack([np.full(len(first), i), first, count, anchor[known], stretch]))
            row, *columns = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(row)), piece.column("copies").take(pa.array(row)),
                                              *map(pa.array, columns)], ["id", "copies", "at", "windows", "anchor", "stretch"])
    return run


def _windows(length: int):
    """The windows of the stretches listed with each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches):
            data, bounds = arrow_text.text_bytes(piece.column("text"))
            hashes, rows = word_hashes.word_hashes(data, bounds, fold_case=False)
            out = []
            for i, (a, b) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
                listed = piece.column("stretches")[i].values
                at, count, anchor, n = (listed.field(c).to_numpy() for c in ("at", "windows", "anchor", "n"))
                ends = np.cumsum(count)
                begin = np.repeat(at - ends + count, count) + np.arange(ends[-1])
                window = word_hashes.span_hashes(hashes[a:b], begin, begin + length).view(np.int64)
                out.append(np.stack([np.full(len(begin), i), begin, np.repeat(anchor, count), window, np.repeat(n, count)]))
            row, *columns = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(row)), *map(pa.array, columns)],
                                             ["id", "at", "anchor", "window", "n"])
    return run


def factors(at: np.ndarray, windows: np.ndarray, source: np.ndarray, there: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the passages found begin a factor of the greedy parse, and the factors' words.

    A passage of so many ``windows`` starts at ``at`` and copies the one that starts at ``there``
    in ``source``; a factor goes on while the next passage copies what follows there.
    """
    breaks = (np.diff(at) != windows[:-1]) | (np.diff(there) != windows[:-1]) | (source[1:] != source[:-1])
    first = np.flatnonzero(np.concatenate([[True], breaks])[:len(at)])
    last = np.append(first[1:], len(at)) - 1
    return first, at[last] + windows[last] - at[first] + length - 1


def _parse(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = batch.column("found")[i].values
                source = found.field("source")
                first, words = factors(found.field("at").to_numpy(), found.field("windows").to_numpy(),
                                       source.dictionary_encode().indices.to_numpy(), found.field("there").to_numpy(), length)
                out = pa.StructArray.from_arrays([found.field("at").take(pa.array(first)), pa.array(words), source.take(pa.array(first)),
                                                  found.field("there").take(pa.array(first))], ["start", "words", "source", "source_start"])
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(out)], pa.int32()), out)],
                                                 ["id", "factors"])
    return run


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words outside all factors."""
    for piece in arrow_text.pieces(batches):
        removed, texts = [], []
        for text, spans in zip(piece.column("text").cast(pa.binary()), piece.column("factors")):
            words = text.as_py().split()
            starts, sizes = (spans.values.field(c).to_numpy() for c in ("start", "words"))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + sizes, -1)
            keep = np.cumsum(edges)[:-1] == 0
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]).decode())
        yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         ["id", "n_removed", "kept_text"])


def passage_factors(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` (id, text), and (id, text, factors) of documents with repeated passages.

    Of documents with equal words only the smallest id is parsed.
    """
    kind = docs.schema["id"].dataType.simpleString()
    index = save(docs.mapInArrow(_index(length), f"id {kind}, n_words long, digest binary, anchors array<long>"), "anchor_index")
    classes = save(index.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "text_classes")
    single = save(index.where("size(anchors) > 0").join(classes.select("id", "copies"), "id")
                  .select("id", "copies", F.explode("anchors").alias("anchor")), "anchors")
    repeated = save(single.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor"), "repeated_anchors")
    mine = (single.join(repeated, "anchor").groupBy("id")
            .agg(F.first("copies").alias("copies"), F.collect_set("anchor").alias("anchors")))
    # Always by an exchange of both sides: the suspects grow with the corpus.
    suspects = save(docs.join(save(mine, "suspects").hint("merge"), "id"), "suspect_texts")
    place = F.struct("id", "at")
    stretches = save(suspects.mapInArrow(_stretches(length), f"id {kind}, copies long, at long, windows long, anchor long, stretch long"), "stretches")
    distinct = save(stretches.groupBy("anchor", "stretch")
                    .agg(F.sum("copies").alias("n"), F.first("windows").alias("windows"), F.min(place).alias("low"), F.max(place).alias("high")),
                    "distinct_stretches")
    # Left over are single stretches whose anchor has others.
    partly = save(distinct.groupBy("anchor").agg(F.count("*").alias("others"), F.min("n").alias("least")).where("others > 1 and least = 1")
                  .select("anchor"), "partly_copied")
    listed = (distinct.join(partly, "anchor").select("low.id", F.struct("low.at", "windows", "anchor", "n").alias("s"))
              .groupBy("id").agg(F.sort_array(F.collect_list("s")).alias("stretches")))
    windows = save(suspects.select("id", "text").join(save(listed, "listed_stretches").hint("merge"), "id")
                   .mapInArrow(_windows(length), f"id {kind}, at long, anchor long, window long, n long"), "windows")
    shared = save(windows.groupBy("anchor", "window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high"), "shared_windows")
    source = F.when(F.col("low") == place, F.col("high")).otherwise(F.col("low"))
    whole = (stretches.where("copies = 1").join(distinct.where("n > 1").select("anchor", "stretch", "low", "high"), ["anchor", "stretch"])
             .select("id", "at", "windows", source.alias("s")))
    single = windows.where("n = 1").join(shared, ["anchor", "window"]).select("id", "at", F.lit(1).cast("long").alias("windows"), source.alias("s"))
    found = F.struct("at", "windows", F.col("s.id").alias("source"), F.col("s.at").alias("there"))
    parsed = (whole.union(single).groupBy("id").agg(F.sort_array(F.collect_list(found)).alias("found"))
              .mapInArrow(_parse(length), f"id {kind}, factors array<struct<start: long, words: long, source: {kind}, source_start: long>>"))
    return index, suspects.select("id", "text").join(save(parsed, "factors"), "id")


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, n_removed, kept_text, kept_sha256) for each document.

    A word is removed when a window of ``length`` words around it has the same words as a window
    that starts anywhere else, in the same document too; all copies go, the first included. Words
    are split at ASCII white space and compared as they are; kept words are joined by one space.
    kept_text is null where nothing was removed, as the text then stands as it is. A null or
    empty text has no words. Ids must be unique and not null; other columns are ignored.
    Windows are compared by two 64-bit hashes, of the anchor and of all words.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    index, parsed = passage_factors(docs, length)
    kept = parsed.mapInArrow(_kept, f"id {kind}, n_removed long, kept_text string")
    # Where all words of a document stand in another, every window repeats.
    copied = save(index.where(f"n_words >= {length}").groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "copied_texts")
    whole = F.col("copies").isNotNull()
    return (index.select("id", "n_words", "digest").join(copied, "digest", "left").join(kept, "id", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
                    F.when(whole, F.sha2(F.lit(""), 256)).when(F.col("n_removed").isNull(), F.lower(F.hex("digest")))
                    .otherwise(F.sha2("kept_text", 256)).alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=35).drop("kept_text")

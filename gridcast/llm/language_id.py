"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language by rank. A document's own most frequent
n-grams are compared with each profile by the sum of how far each one is out of place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import arrow_text
from gridcast.llm.byte_pairs import LETTER, char_classes

#: N-grams in a profile, and the longest.
PROFILE, LONGEST = 400, 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each letter's lower-case form, and 0 for every other code point."""
    out = np.zeros(0x110000, np.uint64)
    letters = np.flatnonzero(char_classes() == LETTER)
    out[letters] = [ord(c.lower()[0]) for c in map(chr, letters.tolist())]
    return out


def grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct n-grams as numbers, and how often they occur.

    An n-gram lies within a word or takes in one of its ends. Code points are 21 bits of the number.
    """
    for text in column:
        chars = _letters()[np.frombuffer((text.as_py() or "").encode("utf-32-le", "replace"), np.uint32)]
        chars = np.concatenate([np.zeros(1, np.uint64), chars, np.zeros(1, np.uint64)])
        chars = chars[np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0)])]
        found = [chars[chars != 0]]
        for size in range(2, LONGEST + 1):
            code = chars[:len(chars) - size + 1]
            inside = np.ones(len(code), bool)
            for i in range(1, size):
                part = chars[i:i + len(code)]
                inside &= (part != 0) | (i == size - 1)
                code = (code << np.uint64(21)) | part
            found.append(code[inside & (code >> np.uint64(21) != 0)])
        yield np.unique(np.concatenate(found), return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in arrow_text.pieces(batches):
        langs = piece.column("lang").to_pylist()
        found = list(grams(piece.column("text")))
        for lang in sorted(set(langs)):
            mine = [g for g, named in zip(found, langs) if named == lang]
            codes, place = np.unique(np.concatenate([c for c, _ in mine]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in mine]), len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(codes)), pa.array(codes.view(np.int64)), pa.array(counts)],
                                             ["lang", "gram", "n"])


def learn_profiles(texts: DataFrame, per_language: int = 4000) -> dict[str, np.ndarray]:
    """The profile of each language in ``texts`` (id, text, lang).

    Languages with more rows are learned from about ``per_language`` of them, picked by a hash of
    the id. Rows without text or language teach nothing.
    """
    texts = texts.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n)))), F.col("lang"))
    picked = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    counts = (picked.select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    out: dict[str, list] = {lang: [] for lang in sorted(sizes)}
    for row in top.orderBy("lang", "rank").collect():
        out[row["lang"]].append(row["gram"])
    return {lang: np.array(found, np.int64).view(np.uint64) for lang, found in out.items() if found}


class Profiles:
    """Profiles laid out to rank a text's n-grams in all languages at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.uint64)]))
        self.ranks = np.full((len(self.grams), len(self.langs)), PROFILE * 2)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, codes: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, the first by name of several, and
        1 less the distance as a share of the largest possible."""
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        mine = _ranked(codes, counts)
        at = np.minimum(np.searchsorted(self.grams, mine), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == mine)[:, None], self.ranks[at], PROFILE * 2)
        distance = np.minimum(np.abs(ranks - np.arange(len(mine))[:, None]), PROFILE).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (PROFILE * len(mine)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) for each document.

    A null or empty text and one without letters are ``und`` with score 0, as is every text when
    there are no profiles. Rows stay as they are, repeated ones too; other columns are ignored.
    """
    ready = Profiles(profiles)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches):
            found = [ready.predict(*g) for g in grams(piece.column("text"))]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, a missing ``lang_col`` filled with the language found.

    Null, empty and letterless texts go. A text in a script that no profile knows stays, and so do
    all texts when there are no profiles; their language stays as it is. Repeated rows are treated
    alike, and all columns keep their names and order.
    """
    ready = Profiles(profiles)
    place = docs.columns.index(lang_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrow_text.pieces(batches, text_col):
            texts = [(t.as_py() or b"").decode("utf-8", "replace") for t in piece.column(text_col).cast(pa.binary())]
            letters, langs = [], []
            for codes, counts in grams(pa.array(texts, pa.string())):
                lang, score = ready.predict(codes, counts)
                letters.append(len(codes) > 0)
                langs.append(lang if score > 0 else None)
            field = piece.schema.field(place)
            named = pc.coalesce(piece.column(place), pa.array(langs, field.type))
            yield piece.set_column(place, field, named).filter(pa.array(letters, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learned_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from the documents that aren't held out."""
    return learn_profiles(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by profiles learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, learned_profiles(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

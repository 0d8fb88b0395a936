"""Benchmark passages in documents, found by pigeonhole pieces and verified by edit distance.

With room for k edits, an item is split into k + 1 pieces; wherever the item stands with at most k
edits, at least one piece stands unchanged. All pieces are searched for at once, and each hit is
verified by Myers' bit-parallel edit distance on the text around it. A short item must stand
unchanged, and as whole words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridcast.llm import arrow_text

#: Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 8_000_000
IGNORED = (string.punctuation + string.whitespace).encode()
#: An item of fewer bytes without case, white space and punctuation is short.
SHORT = 25
#: A word, or any other character. Scripts without spaces between words (Thai to Khmer, Chinese, Japanese) have a word in each character.
PARTS = re.compile(r"(?:[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]|[\u0300-\u036f])+|.", re.DOTALL)


def normalised(text: str | None) -> str:
    """Lower-cased UTF-8 bytes without ASCII white space and punctuation, a character for each."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, IGNORED).decode("latin-1")


def edges(text: str) -> set[int]:
    """The places in the normalised text where words begin or end."""
    return {0, *accumulate(len(normalised(part)) for part in PARTS.findall(text.lower()))}


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of about equal length, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into any substring of ``text``, by Myers' bit vectors."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = every, 0, len(item)
    best = score
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (every & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        best = min(best, score)
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        equal |= down
        up = right_down | (every & ~(equal | right_up))
        down = right_up & equal
    return best


class Items:
    """Benchmark items with the automaton that finds their pieces."""

    def __init__(self, items: tuple[tuple, ...], error_rate: float):
        self.items = [(item, text, int(len(text) * error_rate) if len(text) >= SHORT else 0) for item, text in items]
        self.automaton = ahocorasick.Automaton()
        found: dict[str, list] = {}
        for i, (_, text, edits) in enumerate(self.items):
            for at, piece in pieces(text, edits):
                found.setdefault(piece, []).append((i, at + len(piece)))
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str | None) -> Iterator[tuple]:
        """(item, distance) of each item within its edits of some passage of ``text``, a short one as whole words."""
        begins: dict[int, set[int]] = {}
        raw, text, words = text or "", normalised(text), None
        for end, places in self.automaton.iter(text):
            for i, done in places:
                begins.setdefault(i, set()).add(end + 1 - done)
        for i in sorted(begins):
            item, wanted, edits = self.items[i]
            if len(wanted) < SHORT:
                words = words or edges(raw)
                if any(begin in words and begin + len(wanted) in words for begin in begins[i]):
                    yield item, 0
                continue
            best, last = edits + 1, None
            for begin in sorted(begins[i]):
                if last is None or begin > last:
                    # Hits this close together lie in one window.
                    last = begin + edits
                    window = text[max(0, begin - edits):last + len(wanted) + edits]
                    best = min(best, 0 if wanted in window else distance(wanted, window))
            if best <= edits:
                yield item, best


@lru_cache(maxsize=1)
def _ready(items: tuple[tuple, ...], error_rate: float) -> Items:
    return Items(items, error_rate)


def item_groups(benchmark: DataFrame) -> list[tuple[tuple, ...]]:
    """The items (item_id, text) of ``benchmark`` to search for, in groups of bounded size.

    Null items are left out, and those of nothing but white space and punctuation.
    """
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    parts = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    groups = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        groups.append(tuple((r["item_id"], text) for r in rows if (text := normalised(r["text"]))))
    return [g for g in groups if g]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, item_id, distance) for each benchmark item that stands in a document.

    ``benchmark`` has item_id and text. Case, ASCII white space and ASCII punctuation don't count,
    and neither do up to ``error_rate`` edits a byte; an item of fewer than SHORT bytes must stand
    as whole words, without edits. A null or empty text has no leaks. A repeated item or document
    row is reported as often as it stands there; other columns are ignored. Each group of items
    takes one pass over the documents.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, distance int"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in item_groups(benchmark):
        out = out.union(docs.mapInArrow(_search(items, error_rate, to_arrow_type(benchmark.schema["item_id"].dataType)), schema))
    return out.withColumnRenamed("id", id_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item stands, judged as by benchmark_leaks."""
    for items in item_groups(benchmark):
        docs = docs.where(_clean(items, error_rate)(F.make_valid_utf8(F.col(text_col).cast("string"))))
    return docs


def _clean(items: tuple[tuple, ...], error_rate: float):
    @F.pandas_udf("boolean")
    def clean(texts):
        ready = _ready(items, error_rate)
        return texts.map(lambda text: next(ready.search(text), None) is None).astype(bool)
    return clean


def _search(items: tuple[tuple, ...], error_rate: float, kind: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = _ready(items, error_rate)
        for piece in arrow_text.pieces(batches):
            rows, found = [], []
            for i, text in enumerate(piece.column("text")):
                for hit in ready.search(text.as_py()):
                    rows.append(i)
                    found.append(hit)
            yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(rows, pa.int64())), pa.array([f[0] for f in found], kind),
                                              pa.array([f[1] for f in found], pa.int32())], ["id", "item_id", "distance"])
    return run


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in the documents."""
    return benchmark_leaks(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))

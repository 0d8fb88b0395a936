"""Byte-level BPE encoding and decoding, with the text split by array operations.

The texts of a block become one array of code points, each mapped to a class (letter, number,
white space, other). The splitting automaton's state after a character depends on at most the
four characters around it, so the composed transition functions are constant after two doubling
steps of an associative scan; what is left of the scan are comparisons of the class array with
its own shifts. The slices between the boundaries go through a cache of merged pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text, word_hashes

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
#: Slots of a worker's cache of merged pieces, a power of two, and the ids held before it starts anew.
CACHE_PIECES, CACHE_IDS = 1 << 20, 1 << 22
#: What may follow an apostrophe that opens a piece, to form a piece with it.
ONE_LETTER, TWO_LETTERS = ("s", "t", "m", "d"), ("re", "ve", "ll")


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    out = np.zeros(0x110000, np.uint8)
    # Surrogates are no characters and stay OTHER.
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            out[[ord(c) for c in run[0]]] = kind
    return out


def piece_starts(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each code point, whether a piece begins there; no piece crosses a document bound."""
    kind = char_classes()[chars]
    opens = bounds[:-1][bounds[:-1] < len(chars)]
    before = np.concatenate([[np.uint8(EDGE)], kind[:-1]])
    before[opens] = EDGE
    after = np.concatenate([kind[1:], [np.uint8(EDGE)]])
    after[opens[opens > 0] - 1] = EDGE
    blank = np.concatenate([[False], chars[:-1] == 0x20]) & (before != EDGE)
    white = kind == SPACE
    # A run of white space leaves its last character to what follows; a blank joins the next piece.
    start = np.where(white, (before != SPACE) | ((after != SPACE) & (after != EDGE)), (before != kind) & ~blank)
    for at in np.flatnonzero((chars == 0x27) & start & (after == LETTER)).tolist():
        follows = "".join(map(chr, chars[at + 1:at + 3].tolist()))
        size = 1 if follows[0] in ONE_LETTER else 2 if follows in TWO_LETTERS and before[at + 2] != EDGE else 0
        if size:
            start[at + 1:at + 1 + size] = False
            if at + 1 + size < len(chars) and kind[at + 1 + size] == LETTER:
                start[at + 1 + size] = True
    return start


class BytePairs:
    """A vocabulary given as ranks of byte strings, one base64 string and rank a line."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        texts = [b""] * (max(ranks.values(), default=-1) + 1)
        for text, rank in ranks.items():
            texts[rank] = text
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self._forget()

    def _forget(self) -> None:
        """Empty the cache: by slot a piece's hash, the place of its ids among all, and their number."""
        self.keys = np.zeros(CACHE_PIECES, np.uint64)
        self.places = np.zeros((2, CACHE_PIECES), np.int64)
        self.merged = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all documents in one array, and where each document's begin. Null is empty."""
        data, bounds = arrow_text.text_bytes(column)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        starts = at[piece_starts(chars, np.searchsorted(at, bounds))]
        ends = np.append(starts[1:], len(data))[:len(starts)]
        places = self._merge(data, starts, ends)
        ids, counts = self.merged[_runs(*places)], places[1]
        if not np.array_equal(self.decode(ids), data):
            # Two pieces have one hash: merge each by its bytes.
            self._forget()
            merge = lru_cache(maxsize=None)(self.merger.encode_ordinary)
            found = [merge(data[a:b].tobytes().decode()) for a, b in zip(starts.tolist(), ends.tolist())]
            ids, counts = np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each piece, the place of its ids in ``merged`` and their number.

        A piece is known by a 64-bit hash of its bytes and length. New pieces are merged once each.
        """
        if len(self.merged) > CACHE_IDS:
            self._forget()
        hashes = word_hashes.span_hashes(word_hashes.BYTE_VALUES[data], starts, ends)
        slots = (hashes & np.uint64(CACHE_PIECES - 1)).astype(np.int64)
        places = self.places[:, slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
        first = new[first]
        merge = self.merger.encode_ordinary
        ids = [merge(data[a:b].tobytes().decode()) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        found = np.stack([len(self.merged) + np.cumsum(counts) - counts, counts])
        self.merged = np.concatenate([self.merged, np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())])
        places[:, new] = found[:, same]
        # Of several new pieces with one slot, the last takes it.
        self.keys[slots[first]] = hashes[first]
        self.places[:, slots[first]] = found
        return places

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token begins in the text, and at last the text's length."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.texts[_runs(self.starts[ids], self.lengths[ids])]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def _loaded(lines: bytes) -> BytePairs:
    return BytePairs(lines)


class Vocabulary:
    """The rank file's content, sent to the executors once; a vocabulary's size doesn't depend on the corpus."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as file:
            self.lines = spark.sparkContext.broadcast(file.read())

    def load(self) -> BytePairs:
        """The vocabulary, built once in each worker."""
        return _loaded(self.lines.value)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, offsets): each document's token ids and the bytes at which the tokens begin.

    Every piece of the split text is merged by itself, and no special tokens are added, so that
    decoding gives back the text's exact bytes. A null or empty text has no tokens. Rows stay as
    they are, repeated ids too; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary.load()
        for piece in arrow_text.pieces(batches):
            ids, bounds = coder.encode(piece.column("text"))
            starts = coder.offsets(ids)[:-1]
            starts = starts - np.repeat(np.append(starts, 0)[bounds[:-1]], np.diff(bounds))
            yield pa.RecordBatch.from_arrays([piece.column("id"), arrow_text.lists(ids.astype(np.int32), bounds, pa.int32()),
                                              arrow_text.lists(starts, bounds, pa.int64())], ["id", "ids", "offsets"])

    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, ids array<int>, offsets array<long>").withColumnRenamed("id", id_col)


def _digests(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """SHA-256 of the bytes of each slice, in lower-case hex."""
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.string())


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, ids_sha256, decoded_sha256): digests of each document's ids and decoded bytes.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers. Encoding and decoding
    run in one pass over the texts. Nulls and repeated rows are treated as by encode_documents.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary.load()
        for piece in arrow_text.pieces(batches):
            ids, bounds = coder.encode(piece.column("text"))
            decoded, at = coder.decode(ids), coder.offsets(ids)[bounds]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(np.diff(bounds)), _digests(ids.astype("<u4"), bounds),
                                              _digests(decoded, at)], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return (docs.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), Vocabulary(spark))

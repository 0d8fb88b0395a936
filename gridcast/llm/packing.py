"""Token rows of fixed length for training, packed from documents.

Documents are tokenised, cut into segments of at most one row's length, and packed best-fit
decreasing: segments go from the longest to the shortest into the fullest row that has room. Each
task packs its documents in groups of a bounded number of tokens, so its memory doesn't grow with
the corpus and a lost task packs the same groups again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text
from gridcast.llm.byte_pairs import Vocabulary

#: Tokens packed together.
GROUP_TOKENS = 2 << 20


class Capacities:
    """Open rows by free length, with a segment tree to find the smallest length that suffices."""

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.tree = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, free: int, step: int) -> None:
        node = self.width + free
        while node:
            self.tree[node] += step
            node >>= 1

    def put(self, free: int, row: int) -> None:
        """Open ``row`` with ``free`` tokens of room; a full row is closed."""
        if free:
            self.rows[free].append(row)
            self._count(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Take out the row with the least room of at least ``need``: its free length and number."""
        node = self.width + need
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.width
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit(lengths: np.ndarray, length: int) -> list[list[int]]:
    """Segment numbers of each row, no row over ``length``. Equal lengths go in their given order."""
    rows: list[list[int]] = []
    open_rows = Capacities(length)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        free, row = open_rows.take(need) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        open_rows.put(free - need, row)
    return rows


def _packed(tokens: list[np.ndarray], docs: list, length: int, pad: int) -> tuple[list, ...]:
    """The columns of one group's rows."""
    sources = [(d, at, min(length, len(t) - at)) for d, t in enumerate(tokens) for at in range(0, len(t), length)]
    rows = best_fit(np.array([s[2] for s in sources], np.int64), length)
    matrix = np.full((len(rows), length), pad, np.int32)
    positions = np.zeros((len(rows), length), np.int32)
    counts, bounds, ids, starts = [], [], [], []
    for r, row in enumerate(rows):
        at = [0]
        for i in row:
            d, begin, n = sources[i]
            matrix[r, at[-1]:at[-1] + n] = tokens[d][begin:begin + n]
            positions[r, at[-1]:at[-1] + n] = np.arange(n)
            at.append(at[-1] + n)
        counts.append(at[-1])
        bounds.append(at)
        ids.append([docs[sources[i][0]] for i in row])
        starts.append([sources[i][1] for i in row])
    return matrix, positions, counts, bounds, ids, starts


def pack_tokens(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, pad: int = 50256,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``length`` token ids that hold every token of every document exactly once.

    Columns: pack_id (unique), n_tokens (the rest of the row is ``pad``), input_ids, position_ids
    (from 0 in each segment), cu_seqlens (0 and the end of each segment), doc_ids and doc_starts
    (each segment's document and its first token's place there). A document longer than a row is
    cut into segments that doc_starts puts together again. A null or empty text has no tokens and
    so no segment; repeated ids are packed as separate documents; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    id_type = docs.schema["id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        coder, kind = vocabulary.load(), to_arrow_type(id_type)
        first = TaskContext.get().partitionId() << 33
        tokens, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, tokens, ids, held
            matrix, positions, counts, bounds, doc_ids, starts = _packed(tokens, ids, length, pad)
            for at in range(0, len(matrix), 256):
                n = len(matrix[at:at + 256])
                grid = np.arange(n + 1) * length
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(n) + first), pa.array(counts[at:at + n], pa.int32()),
                    arrow_text.lists(matrix[at:at + n].ravel(), grid, pa.int32()),
                    arrow_text.lists(positions[at:at + n].ravel(), grid, pa.int32()),
                    pa.array(bounds[at:at + n], pa.list_(pa.int32())), pa.array(doc_ids[at:at + n], pa.list_(kind)),
                    pa.array(starts[at:at + n], pa.list_(pa.int64())),
                ], ["pack_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])
                first += n
            tokens, ids, held = [], [], 0

        for piece in arrow_text.pieces(batches):
            every, bounds = coder.encode(piece.column("text"))
            for doc, a, b in zip(piece.column("id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                if b > a:
                    tokens.append(every[a:b])
                    ids.append(doc)
            held += len(every)
            if held >= GROUP_TOKENS:
                yield from flush()
        if tokens:
            yield from flush()

    return docs.mapInArrow(run, "pack_id long, n_tokens int, input_ids array<int>, position_ids array<int>, "
                                f"cu_seqlens array<int>, doc_ids array<{id_type.simpleString()}>, doc_starts array<long>")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in rows of 2,048."""
    return pack_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), Vocabulary(spark))

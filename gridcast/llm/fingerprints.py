"""Document fingerprints whose agreement estimates the generalised Jaccard similarity.

The terms of a text are its words, weighted by how often they occur. Consistent weighted sampling
draws one (term, level) per sample so that two texts draw the same with probability

    sum of min(weights) / sum of max(weights)

over all terms. For a term of weight w, with r and c from a gamma distribution of shape 2 and b
uniform, all three fixed by the term and the sample's number,

    level = floor(ln(w) / r + b),   ln(a) = ln(c) - r * (level - b + 1)

and the term with the least a is drawn (Ioffe, "Improved Consistent Sampling, Weighted Minhash
and L1 Sketching", 2010).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.word_hashes import mix

SAMPLES = 64
#: Hexadecimal digits of one sample in a fingerprint; different draws look alike once in 65,536.
DIGITS = 4
#: (word, count) pairs whose draws a task remembers, at 4 bytes a sample.
REMEMBERED = 1 << 16


def _gamma(bits: np.ndarray) -> np.ndarray:
    """A number from a gamma distribution of shape 2 for each 64 random bits."""
    halves = np.ascontiguousarray(bits).view(np.uint32).reshape(*bits.shape, 2).astype(np.float32)
    halves += np.float32(0.5)
    halves *= np.float32(2.0 ** -32)
    # A product that rounds to 1 would give 0.
    return np.float32(1e-7) - np.log(halves[..., 0] * halves[..., 1])


def _next(bits: np.ndarray) -> np.ndarray:
    """The random bits that follow well-mixed ones."""
    bits = bits * np.uint64(0xD1342543DE82EF95)
    return bits ^ (bits >> np.uint64(32))


def draws(seeds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln(a) and level of each term in one sample, by the term's seed for that sample."""
    bits = mix(seeds)
    r = _gamma(bits)
    bits = _next(bits)
    c = _gamma(bits)
    b = (_next(bits) >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
    level = np.floor(np.log(weights, dtype=np.float32) / r + b)
    return np.log(c) - r * (level - b + np.float32(1)), level


class Sampler:
    """Fingerprints of texts, with the draws of recent (word, count) pairs kept."""

    def __init__(self, samples: int):
        self.samples = samples
        self.numbers = mix(np.arange(1, samples + 1, dtype=np.uint64))
        self.empty = "0" * DIGITS * samples
        self._forget()

    def _forget(self) -> None:
        self.rows, self.used = {}, 0
        self.seeds = np.zeros(REMEMBERED, np.uint64)
        self.values = np.zeros((REMEMBERED, self.samples), np.float32)

    def _learn(self, terms: list[tuple[bytes, int]]) -> None:
        new = slice(self.used, self.used + len(terms))
        digests = b"".join([hashlib.blake2b(word, digest_size=8).digest() for word, _ in terms])
        self.seeds[new] = np.frombuffer(digests, np.uint64)
        weights = np.array([count for _, count in terms], np.float32)
        self.values[new] = draws(self.seeds[new, None] ^ self.numbers, weights[:, None])[0]
        self.rows.update(zip(terms, range(new.start, new.stop)))
        self.used = new.stop

    def _least(self, terms: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each sample the least value among ``terms``, and that term's seed and weight."""
        missing = [t for t in terms if t not in self.rows]
        if self.used + len(missing) > REMEMBERED:
            self._forget()
            missing = terms
        if missing:
            self._learn(missing)
        at = np.array([self.rows[t] for t in terms])
        values = self.values[at]
        first = values.argmin(axis=0)
        return (values[first, np.arange(self.samples)], self.seeds[at[first]],
                np.array([count for _, count in terms], np.float32)[first])

    def fingerprint(self, text: bytes) -> str:
        # Sorted, so that a tie falls the same way wherever the words stand.
        terms = sorted(Counter(text.split()).items())
        if not terms:
            return self.empty
        best = self._least(terms[:4096])
        for at in range(4096, len(terms), 4096):
            other = self._least(terms[at:at + 4096])
            less = other[0] < best[0]
            best = tuple(np.where(less, new, old) for new, old in zip(other, best))
        _, seeds, weights = best
        level = draws(seeds ^ self.numbers, weights)[1].astype(np.int64).view(np.uint64)
        return (mix(seeds + mix(level)) >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` without the text columns named in ``columns``, each replaced by its fingerprint
    under the given name.

    Words are runs of bytes between ASCII white space, compared as they are. Texts with equal word
    counts have equal fingerprints. A null, empty or blank text has no words; its fingerprint is
    all zeros, like that of any other such text. Rows keep their other columns as they are,
    repeated rows included; a new name that exists already is an error.
    """
    others = [c for c in docs.columns if c not in columns]
    rows = docs.select(*others, *[F.col(c).cast("string").alias(c) for c in columns])
    clashes = set(columns.values()) & set(others)
    if clashes:
        raise ValueError(f"columns exist already: {sorted(clashes)}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        before: dict[bytes, str] = {}
        for batch in batches:
            texts = [batch.column(c).cast(pa.binary()) for c in columns]
            made: list[list[str]] = [[] for _ in columns]
            for row in zip(*texts):
                # A text often stands in the row before as well.
                known: dict[bytes, str] = {}
                for text, out in zip(row, made):
                    text = text.as_py() or b""
                    if text not in known:
                        known[text] = before.get(text) or sampler.fingerprint(text)
                    out.append(known[text])
                before = known
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *[pa.array(m, pa.string()) for m in made]],
                                             [*others, *columns.values()])

    schema = rows.select(*others).schema
    for name in columns.values():
        schema = schema.add(name, "string", False)
    return rows.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of samples in which two fingerprints agree, 0 to 1; NULL if one is missing."""
    samples = [F.regexp_extract_all(c, F.lit(f"([0-9a-f]{{{DIGITS}}})"), F.lit(1)) for c in (a, b)]
    same = F.filter(F.zip_with(*samples, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(samples[0])

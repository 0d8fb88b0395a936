"""Near-duplicates and repeated passages against brute force, on small rows built here."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import embedding_duplicates, near_duplicates, repeated_passages, word_hashes
from gridcast.llm.components import components

WORDS = [f"{a}{b}" for a in "bcdfgh" for b in ("a", "e", "io", "ü")]


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def texts():
    """Made-up documents: singles, copies, a group of near copies, short, empty and null ones."""
    pick = random.Random(3)
    base = pick.choices(WORDS, k=120)
    rows = [" ".join(pick.choices(WORDS, k=pick.randrange(1, 80))) for _ in range(30)]
    for _ in range(40):
        near = list(base)
        for at in pick.sample(range(120), pick.randrange(4)):
            near[at] = pick.choice(WORDS)
        rows.append(" ".join(near))
    rows += [rows[0], rows[0].upper(), rows[1].replace(" ", "\n\t"), "", None, "  ", "ba be", "BA  be", "ba", " ", "x" * 5000]
    return list(enumerate(rows, 7))


@pytest.mark.parametrize("pairs", [8, 0])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, pairs):
    # With no pairs allowed in small buckets, every bucket goes through the central document and tiles.
    monkeypatch.setattr(near_duplicates, "PAIRS", pairs)
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    rows = texts()
    sets = {i: near_duplicates.shingle_set((t or "").encode(), 4) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, component string, id int")
    got = near_duplicates.near_duplicates(docs, size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_do_not_depend_on_how_many_are_computed_at_once(monkeypatch):
    sets, starts = word_hashes.mix(np.arange(1, 41, dtype=np.uint64)), np.array([0, 1, 4, 30])
    values = (sets >> np.uint64(32)).astype(np.uint32)
    want = [(near_duplicates.FACTORS * v + near_duplicates.SHIFTS).min(axis=1).tolist() for v in np.split(values, starts[1:])]
    for cached in (1, 7, 1000):
        monkeypatch.setattr(near_duplicates, "CACHED", cached)
        assert near_duplicates.signatures_of(sets, starts).tolist() == want


def test_sketches_of_repeated_missing_and_short_texts():
    rows = [None, "ba be ba be ba be ba", "", "ca", "ba be ba be ba", " "]
    batch = pa.RecordBatch.from_pydict({"id": range(6), "text": pa.array(rows, pa.string())})
    out = pa.Table.from_batches(near_duplicates._sketches(4)([batch])).to_pydict()
    assert out["n_shingles"] == [0, 2, 0, 1, 2, 0]
    assert out["digest"][1] == out["digest"][4] != out["digest"][3] and out["codes"][1] == out["codes"][4]
    assert out["digest"][0] == out["digest"][2] == out["digest"][5] == bytes(16)


def test_components_of_a_long_path_and_of_nothing(spark):
    path = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(40, 41), (41, 40), (50, 50), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in components(path).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 41: 40}
    assert components(path.limit(0)).count() == 0


def test_repeated_passages_match_all_windows(spark):
    rows = texts()
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[at:at + 12]) for w in words.values() for at in range(len(w) - 11))
    want = {}
    for i, w in words.items():
        gone = {k for at in range(len(w) - 11) if seen[tuple(w[at:at + 12])] > 1 for k in range(at, at + 12)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = repeated_passages.remove_repeated_passages(docs, length=12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_factors_break_where_the_source_changes():
    first, words = repeated_passages.factors(np.array([3, 5, 6, 9]), np.array([2, 1, 1, 4]), np.array([0, 0, 1, 1]), np.array([7, 9, 2, 6]), 10)
    assert first.tolist() == [0, 2, 3] and words.tolist() == [12, 10, 13]


@pytest.mark.parametrize("plan", [None, (3, 20)])
def test_embedding_links_match_all_pairs(spark, monkeypatch, plan):
    if plan:
        monkeypatch.setattr(embedding_duplicates, "key_plan", lambda count, cosine: plan)
    monkeypatch.setattr(embedding_duplicates, "TILE", 16)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 16))
    vectors = np.repeat(base, 5, axis=0) + rng.standard_normal((60, 16)) * rng.choice([0, .05, .3], (60, 1))
    rows = [(i, v.astype("f4").tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], [2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1], 0)]
    unit = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            unit[i] = (label, len(v)), np.array(v, float) / np.linalg.norm(v)
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a][0] == unit[b][0] and unit[a][1] @ unit[b][1] >= 0.93]
    counts, want = Counter(i for pair in links for i in pair), smallest_reachable([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = embedding_duplicates.embedding_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (counts[i], want[i]) for i in want}
    assert embedding_duplicates.embedding_duplicates(table.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_place(monkeypatch):
    monkeypatch.setattr(word_hashes, "SEGMENT", 8)
    data = np.frombuffer(b"one two  one\tTWO" + b"one", np.uint8)
    hashes, rows = word_hashes.word_hashes(data, np.array([0, 16, 16, 19]), fold_case=True)
    assert rows.tolist() == [0, 4, 4, 5]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] != hashes[0]


def thue_morse(a, b):
    """Two words of 1,024 letters, made to have one polynomial hash modulo any power of two."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join((a, b)[i] for i in bits), "".join((b, a)[i] for i in bits)


def test_crafted_words_are_told_apart(spark):
    one, other = thue_morse("a", "b")
    df = spark.createDataFrame([(1, one), (2, other), (3, f"{one} " * 40), (4, f"{other} " * 40)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()} == {1: 1, 2: 2, 3: 3, 4: 4}
    long = [f"{word} " + " ".join(f"w{i}" for i in range(start, start + 8)) for word, start in ((one, 0), (other, 0))]
    df = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(df, length=9).collect()] == [0, 0]


def test_crafted_words_keep_their_tokens():
    from gridcast.llm.byte_pairs import BytePairs
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = BytePairs(file.read())
    texts = list(thue_morse("a", "b"))
    for _ in range(2):
        assert coder.decode(coder.encode(pa.array(texts))[0]).tobytes().decode() == "".join(texts)


def test_equal_hashes_are_noticed_by_the_bytes(monkeypatch):
    from gridcast.llm.byte_pairs import BytePairs
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = BytePairs(file.read())
    monkeypatch.setattr(word_hashes, "span_hashes", lambda values, starts, ends: np.full(len(starts), 7, np.uint64))
    ids, bounds = coder.encode(pa.array(["one two", "", "three"]))
    assert coder.decode(ids[:bounds[1]]).tobytes() == b"one two" and coder.decode(ids[bounds[2]:]).tobytes() == b"three"

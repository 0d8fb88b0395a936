"""Secrets in documents: candidates by shape, false positives removed by a random forest.

A candidate is a run of 16 or more key characters with letters and digits, any value assigned to a
name that speaks of a secret, or the password within an address. The forest judges it by its length,
character transitions, dictionary coverage, whether it belongs to a path, and the neighbouring words.
The dictionary is the corpus's own most frequent words. The forest is trained with MLlib from labelled
findings; its nodes, whose number is bounded by trees and depth, and the dictionary, of SHARE words at
most, are sent to the tasks, so that texts are neither shuffled nor joined.
"""

from __future__ import annotations

import math
import random
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import arrow_text
from gridcast.llm.storage import save
from gridcast.session import work_path

CANDIDATE = re.compile(rb"[A-Za-z0-9_+/=\-]{16,}")
TREES, DEPTH = 30, 8
#: Characters on either side that count as neighbouring words.
AROUND = 40
#: Words that name a secret, words that name other long values, and words common in identifiers.
SECRET_WORDS = ("token", "secret", "password", "passwd", "apikey", "api_key", "api-key", "private", "credential", "auth", "bearer", "access")
OTHER_WORDS = ("commit", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "guid", "etag", "integrity", "revision", "example")
#: What ends in a name that speaks of a secret, the sign that assigns, and the value: quoted, or up to white space or the next assignment.
NAMED = re.compile(rb"(?i)(?:" + "|".join(SECRET_WORDS).encode() + rb")[\w.\-]*[\"'`\])]*\s*$")
SIGN = re.compile(rb"=>|:=|[=:]")
VALUE = re.compile(rb"""\s*(?:(?i:bearer|basic)\s+)?(?:"((?:[^"\\\r\n]|\\.)+)"|'((?:[^'\\\r\n]|\\.)+)'|`([^`\r\n]+)`|((?:(?![&,;][\w.\-]+=)[^\s"'`<>])+))""")
#: How the issuers of well-known keys begin them.
PREFIXES = (b"AKIA", b"ASIA", b"AIza", b"ghp_", b"gho_", b"ghs_", b"github_pat_", b"glpat-", b"xoxb-", b"xoxp-", b"sk_live_", b"rk_live_",
            b"npm_", b"hf_")
#: The password within an address.
ADDRESS = re.compile(rb"://[^\s/:@]{0,60}:([^\s/@\"'<>]+)@")
#: Words that every dictionary holds, first of all.
COMMON_WORDS = ("the", "and", "for", "with", "your", "here", "this", "not", "are", "you", "from", "must", "enter", "please", "new", "forgot",
                "change", "invalid", "required", "test", "example", "sample", "user", "name", "page", "file", "image", "data", "index", "main",
                "item", "list", "report", "content", "version", "release", "build", "static", "assets", "product", "article", "post", "blog",
                "news", "chapter", "section", "figure", "table", "width", "height", "color", "style", "public", "none", "null", "true", "false",
                "token", "secret", "password", "pass", "key", "private", "access")
#: A word belongs to a corpus's dictionary if at least one word in SHARE is that word, so that there are never more than SHARE.
SHARE = 200_000
#: How many of the dictionary's first words count as everyday words.
EVERYDAY = 200
#: Words within a value: parts of names in mixed case count by themselves.
PARTS = re.compile(rb"[A-Z]?[a-z]{2,}|[A-Z]{3,}")
FEATURES = ("length", "transitions", "digits", "entropy", "coverage", "everyday", "path", "secret_words", "other_words", "assigned", "quoted",
            "named", "symbols", "spaces", "capitals", "prefix", "address")


def frequent_words(docs: DataFrame, text_col: str = "text", share: int = SHARE) -> list[str]:
    """The words of 3 to 20 letters a-z, in any case, that make up at least one in ``share`` of all such words.

    The most frequent come first, ties by name. Null and empty texts have no words.
    """
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col).cast("string")), r"\P{L}+")).alias("word"))
    counts = save(words.where("word rlike '^[a-z]{3,20}$'").groupBy("word").count(), "word_counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # At most ``share`` rows.
    return [r.word for r in sorted(counts.where(F.col("count") * share >= total).collect(), key=lambda r: (-r["count"], r.word))]


def dictionary(words: Iterable[str] = ()) -> dict[bytes, int]:
    """Each word's rank: COMMON_WORDS come first, then ``words`` in their order."""
    return {word.encode(): rank for rank, word in enumerate(dict.fromkeys((*COMMON_WORDS, *words)))}


def features(text: bytes, start: int, end: int, known: dict[bytes, int]) -> list[float]:
    """What the forest sees of the candidate text[start:end], given a ``dictionary``."""
    value = text[start:end]
    parts = [(len(w), known.get(w.lower(), len(known))) for w in PARTS.findall(value)]
    before = text[max(0, start - AROUND):start].lower()
    after = text[end:end + AROUND].lower()
    kinds = [0 if 48 <= c < 58 else 1 if 97 <= c < 123 else 2 if 65 <= c < 91 else 3 for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1)
    shares = [value.count(c) / len(value) for c in set(value)]
    near = before + b" " + after
    last = before.rstrip(b" \t\"'`")[-1:]
    return [float(len(value)), changes, kinds.count(0) / len(value), -sum(p * math.log2(p) for p in shares),
            sum(n for n, rank in parts if rank < len(known)) / len(value), sum(n for n, rank in parts if rank < EVERYDAY) / len(value),
            float(value.count(b"/") + (before[-1:] in (b"/", b".", b"?", b"&")) + (after[:1] in (b"/", b".", b"?"))),
            float(sum(w.encode() in near for w in SECRET_WORDS)), float(sum(w.encode() in near for w in OTHER_WORDS)),
            float(last in (b"=", b":")), float(before[-1:] in (b'"', b"'", b"`") and after[:1] in (b'"', b"'", b"`")),
            float(last in (b"=", b":") and NAMED.search(before.rstrip(b" \t\"'`").rstrip(b"=:")) is not None), kinds.count(3) / len(value),
            sum(map(value.count, (b" ", b"\t"))) / len(value), sum(k == 2 for k in kinds[1:]) / len(value),
            float(value.startswith(PREFIXES)), float(after[:1] == b"@" and ADDRESS.search(text, max(0, start - 64), end + 1) is not None)]


def candidates(text: bytes) -> list[tuple[int, int]]:
    """Start and end, in bytes, of each candidate, in order. Some may overlap."""
    spans = set()
    for found in CANDIDATE.finditer(text):
        value = found[0]
        if any(48 <= c < 58 for c in value) and any(c >= 65 and c not in b"_" for c in value):
            # An assignment's name and sign aren't part of the value.
            start = found.start() + value.rstrip(b"=").rfind(b"=") + 1
            if found.end() - start >= 16:
                spans.add((start, found.end()))
    for sign in SIGN.finditer(text):
        if NAMED.search(text[max(0, sign.start() - AROUND):sign.start()]) and (found := VALUE.match(text, sign.end())):
            start, end = found.span(found.lastindex)
            if found.lastindex == 4:
                # Marks that end a sentence or close a bracket aren't part of a bare value.
                end = start + len(text[start:end].rstrip(b".,;:)]}"))
            if end > start:
                spans.add((start, end))
    spans.update(found.span(1) for found in ADDRESS.finditer(text))
    return sorted(spans)


def example_findings(count: int = 4000, seed: int = 7, words: Iterable[str] = ()) -> list[tuple[str, bool]]:
    """Labelled findings to start with: made-up lines with one candidate each, and whether it is a secret.

    Ordinary phrases are drawn from COMMON_WORDS and the frequent ``words``, frequent ones more often.
    Teams with findings of their own that were judged by people should train on those.
    """
    pick = random.Random(seed)
    known = [word.decode() for word in dictionary(words)]
    one_of = lambda *makers: pick.choice(makers)()
    text = lambda letters, least, most: "".join(pick.choices(letters, k=pick.randint(least, most)))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    name = lambda least=1, most=12: text(lower, least, most)
    word = lambda: known[int(len(known) ** pick.random()) - 1]
    joined = lambda sign, least, most: sign.join(word() for _ in range(pick.randint(least, most)))
    number = lambda: str(pick.randrange(10_000))
    hexes = lambda: text("0123456789abcdef", *[pick.choice((20, 32, 40, 40, 64))] * 2)
    mixed = lambda: text(lower + lower.upper() + digits, *[pick.choice((20, 24, 32, 40, 64))] * 2)

    def assigned(value: str, names: tuple = SECRET_WORDS, quotes: tuple = ("", '"', '"', "'")) -> str:
        quote = pick.choice(quotes)
        return f"{pick.choice(names)}{pick.choice((' = ', '=', ': ', ':'))}{quote}{value}{quote}"

    def address(value: str) -> str:
        return f"{pick.choice(('postgres', 'mysql', 'https', 'redis', 'amqp'))}://{name(0, 8)}:{value}@{name(3, 9)}.{name(2, 3)}/{name()}"

    password = lambda: one_of(
        lambda: text(lower + lower.upper() + digits + "!#$%^&*?-_.", 8, 19),
        lambda: f"{name(3, 8).title()}{pick.choice(('', '!', '_', '&'))}{number()}{pick.choice(('', '!', '#', '$'))}",
        lambda: f"{name(1, 3).title()}{pick.randrange(10)}{name(2, 4)}{pick.randrange(10)}{name(3, 3)}{pick.choice('!#$%&*')}{pick.randrange(100)}",
        lambda: name(4, 9) + number(), lambda: text(lower + lower.upper() + digits, 8, 15))
    # Words that don't make a sentence: rare ones, or none of the dictionary.
    passphrase = lambda: " ".join(pick.choice((name(3, 9), pick.choice(known[EVERYDAY:] or [name(4, 9)]))) for _ in range(pick.randint(3, 7)))
    sentence = lambda: pick.choice((str, str.capitalize))(joined(" ", 2, 9)) + pick.choice(("", "", ".", "!"))
    hidden = lambda: one_of(lambda: "*" * pick.randint(3, 11), lambda: "${" + name().upper() + "}", lambda: "{{" + name() + "}}",
                            lambda: pick.choice(SECRET_WORDS), word)
    harmless = lambda: one_of(
        name, lambda: name().title(), lambda: name(2, 8).upper(), word, number, hidden, hidden, lambda: f"{name(3, 5)}.{name(3, 8)}",
        lambda: f"{name(3, 6)}_{name(3, 8)}", lambda: f"{name(3, 8)}()", lambda: f"{name(3, 5)}-{name(3, 8)}",
        lambda: f"https://{name()}.example.com/{word()}", lambda: f"20{pick.randrange(10, 30)}-0{pick.randrange(1, 10)}-11")
    secrets = (
        lambda: assigned(one_of(hexes, mixed)), lambda: assigned(one_of(hexes, mixed)), lambda: assigned(password()), lambda: assigned(password()),
        lambda: pick.choice(("", '"', "'")) + pick.choice(PREFIXES).decode() + one_of(lambda: text(lower.upper() + digits, 16, 16), mixed),
        lambda: address(password()), lambda: assigned(passphrase(), quotes=('"', "'")))
    others = (
        lambda: assigned(harmless()), lambda: assigned(harmless()), lambda: assigned(sentence(), quotes=('"', "'")), lambda: address(hidden()),
        lambda: assigned(hexes(), OTHER_WORDS), lambda: f"{pick.choice(OTHER_WORDS)} {hexes()}", lambda: one_of(hexes, mixed),
        lambda: f"https://site.example.com/{joined('-', 3, 5)}-{number()}", lambda: f"/{joined('/', 2, 3)}/{joined('_', 2, 3)}_{number()}.html",
        lambda: assigned(str(uuid.UUID(int=pick.getrandbits(128))), ("id", *OTHER_WORDS)), lambda: joined("_", 4, 6) + "_" + number(),
        lambda: assigned(f"{joined('-', 3, 5)}-{number()}"), lambda: pick.choice(PREFIXES).decode() + joined("_", 3, 4) + "_" + number(),
        lambda: "a1" * pick.randint(8, 20))
    filler = lambda: " ".join(word() for _ in range(pick.randrange(5)))
    return [(f"{filler()} {pick.choice(secrets if i % 2 else others)()} {filler()}", bool(i % 2)) for i in range(count)]


class Forest:
    """A trained forest's nodes as arrays, and the dictionary it was trained with."""

    def __init__(self, nodes: list, known: dict[bytes, int]):
        self.trees, self.known = [], known
        for tree in sorted({n["treeID"] for n in nodes}):
            mine = sorted((n["nodeData"] for n in nodes if n["treeID"] == tree), key=lambda n: n["id"])
            self.trees.append((np.array([n["leftChild"] for n in mine]), np.array([n["rightChild"] for n in mine]),
                               np.array([n["split"]["featureIndex"] for n in mine]),
                               np.array([(n["split"]["leftCategoriesOrThreshold"] or [0.0])[0] for n in mine]),
                               np.array([n["impurityStats"][1] / sum(n["impurityStats"]) for n in mine])))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The mean over all trees of the share of secrets in each row's leaf."""
        total = np.zeros(len(rows))
        for left, right, feature, threshold, share in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                inner = left[at] >= 0
                goes_left = rows[np.arange(len(rows)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += share[at]
        return total / len(self.trees)


def train_forest(spark: SparkSession, words: Iterable[str] = (), findings: list[tuple[str, bool]] | None = None) -> Forest:
    """A forest from labelled findings: texts with their first candidate judged. Both labels must occur.

    ``words`` are the corpus's ``frequent_words``; without them COMMON_WORDS are the dictionary.
    """
    words, rows = list(words), []
    known = dictionary(words)
    for text, secret in findings or example_findings(words=words):
        raw = text.encode()
        for start, end in candidates(raw)[:1]:
            rows.append((features(raw, start, end, known), float(secret)))
    if len({label for _, label in rows}) < 2:
        raise ValueError("findings of both kinds are needed, secrets and others")
    table = spark.createDataFrame(rows, "x array<double>, label double").coalesce(1).select(array_to_vector("x").alias("features"), "label")
    path = work_path(spark, "secret_forest")
    RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(table).save(path)
    return Forest(spark.read.parquet(f"{path}/data").collect(), known)


def find_secrets(text: bytes, forest: Forest, least: float) -> list[tuple[int, int, float]]:
    """(start, end, score) in bytes of each candidate the forest takes for a secret; overlapping ones are one."""
    spans = candidates(text)
    if not spans:
        return []
    out: list[tuple[int, int, float]] = []
    for (a, b), s in zip(spans, forest.score(np.array([features(text, a, b, forest.known) for a, b in spans])).tolist()):
        if s >= least:
            if out and a < out[-1][1]:
                first, end, score = out.pop()
                a, b, s = first, max(b, end), max(s, score)
            out.append((a, b, s))
    return out


def scan_secrets(docs: DataFrame, forest: Forest, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, start, length, score, value_sha256) for each secret; the value itself isn't repeated.

    start and length are in UTF-8 bytes. A null or empty text has no secrets. Repeated documents
    are reported each; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for piece in arrow_text.pieces(batches):
            rows = [(i, a, b - a, s, hashlib.sha256(raw[a:b]).hexdigest()) for i, text in enumerate(piece.column("text").cast(pa.binary()))
                    for raw in [text.as_py() or b""] for a, b, s in find_secrets(raw, forest, least)]
            at, start, length, score, digest = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(at, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                              pa.array(score, pa.float64()), pa.array(digest, pa.string())],
                                             ["id", "start", "length", "score", "value_sha256"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, start long, length long, score double, value_sha256 string").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, forest: Forest, least: float = 0.5, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by ``mark``; all else stays, null texts too."""
    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            raw = text.encode() if text else b""
            for a, b, _ in reversed(find_secrets(raw, forest, least)):
                raw = raw[:a] + mark.encode() + raw[b:]
            return raw.decode() if text else text
        return texts.map(one)
    return docs.withColumn(text_col, clean(F.make_valid_utf8(F.col(text_col).cast("string"))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scan_secrets(docs, train_forest(spark, frequent_words(docs)))

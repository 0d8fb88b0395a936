"""Tokens, packing, languages, benchmark passages, secrets, archives and chats on small rows built here."""

import base64
import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import benchmark_leaks, chat_format, language_id, secret_scan, warc
from gridcast.llm.byte_pairs import BytePairs, Vocabulary, encode_documents, round_trip
from gridcast.llm.packing import best_fit, pack_tokens
from gridcast.session import work_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", None, "  ", "a", "it's 'sad' we'll''ve\n\n x\t\n", "漢字😀 ١٢٣ é́", "ab" * 3000, "\x1c\x85  'S"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_tokens_equal_those_of_the_split_pattern(ranks):
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    pick, coder = random.Random(1), BytePairs(ranks)
    parts = ["'", "s", "re", "ll", "d", " ", " ", "\n", "1", "é", "!", "'s", "a", " ", "漢", "R"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(5000)]
    ids, bounds = coder.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == other.encode_ordinary(text or "")
        assert coder.decode(ids[a:b]).tobytes() == (text or "").encode()


def test_round_trip_and_offsets(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in round_trip(docs, Vocabulary(spark)).collect():
        assert row.decoded_sha256 == hashlib.sha256((ODD[row.doc_id] or "").encode()).hexdigest()
    for row in encode_documents(docs, Vocabulary(spark)).collect():
        assert len(row.ids) == len(row.offsets) and row.offsets[:1] in ([], [0]) and row.offsets == sorted(row.offsets)


def test_packing_keeps_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD * 3)], "doc_id long, text string, pack_id int")
    want = {r.doc_id: r.ids for r in encode_documents(docs, Vocabulary(spark)).collect() if r.ids}
    parts = {}
    for row in pack_tokens(docs, Vocabulary(spark), length=64).collect():
        assert len(row.input_ids) == 64 and set(row.input_ids[row.n_tokens:]) <= {50256}
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert row.position_ids[a:b] == list(range(b - a))
            parts.setdefault(doc, {})[start] = row.input_ids[a:b]
    assert {d: sum((p[at] for at in sorted(p)), []) for d, p in parts.items()} == want


def test_best_fit_takes_the_fullest_row_with_room():
    lengths = np.random.default_rng(2).integers(1, 33, 300)
    rows, free = [], []
    for i in np.argsort(-lengths, kind="stable"):
        room = [(f, r) for r, f in enumerate(free) if f >= lengths[i]]
        if room:
            free[min(room)[1]] -= lengths[i]
        else:
            free.append(32 - lengths[i])
    packed = best_fit(lengths, 32)
    assert sorted(i for row in packed for i in row) == list(range(300))
    assert len(packed) == len(free) and all(lengths[row].sum() <= 32 for row in packed)


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language_id.identify(docs, language_id.learned_profiles(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where(language_id.held_out(found.doc_id)).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(odd, {}).collect()] == ["und"] * 4
    profile = {"fr": np.array([ord("é")], np.uint64)}
    assert [r.lang_pred for r in language_id.identify(odd, profile).orderBy("doc_id").collect()] == ["und"] * 3 + ["fr"]
    scripts = odd.union(spark.createDataFrame([(5, "ქართული ენა"), (6, "ქართული é")], odd.schema))
    labelled = scripts.withColumn("lang", F.when(F.col("doc_id") == 6, F.lit("ka")))
    kept = language_id.with_language(labelled, profile)
    assert {r.doc_id: r.lang for r in kept.collect()} == {4: "fr", 5: None, 6: "ka"} and kept.columns == labelled.columns
    assert {r.doc_id: r.lang for r in language_id.with_language(labelled, {}).collect()} == {4: None, 5: None, 6: "ka"}


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_and_leaks(spark):
    pick = random.Random(4)
    for _ in range(300):
        item, text = ("".join(pick.choices("abc", k=pick.randrange(low, 30))) for low in (1, 0))
        assert benchmark_leaks.distance(item, text) == plain_distance(item, text)
    item = "The quick brown fox jumps over the lazy dog while nobody looks."
    docs = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, item.replace("quick", "quack")), (3, item[:30]), (4, None), (5, ""),
                                  (6, item.replace(" ", "\n"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, "fox"), (11, None)], "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks.benchmark_leaks(docs, benchmark).collect())) == [(1, 9, 0), (1, 10, 0), (2, 9, 1), (2, 10, 0), (3, 10, 0), (6, 9, 0), (6, 10, 0)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [4, 5]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark.where("item_id <> 10")).collect()) == [3, 4, 5]
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    # Ids of any type, a missing one first.
    unnamed = spark.createDataFrame([(None, "fox"), (7, item)], "item_id int, text string").coalesce(1)
    assert sorted((r.doc_id, r.item_id or 0) for r in benchmark_leaks.benchmark_leaks(docs.where("doc_id = 1"), unnamed).collect()) == [(1, 0), (1, 7)]


def test_short_benchmark_items_stand_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "He asked:\n'Who was  Ada?' Nobody knew."), (2, "who was adamant"), (3, "Who is Ada?"), (4, "問い：空はなぜ青い？"),
                                  (5, "a who-was-ada")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who was Ada?"), (2, "空はなぜ青い"), (3, "?!")], "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks.benchmark_leaks(docs, benchmark).collect())) == [(1, 1, 0), (4, 2, 0), (5, 1, 0)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [2, 3]


def test_secrets_on_findings_not_trained_on(spark):
    forest = secret_scan.train_forest(spark)
    right = [bool(secret_scan.find_secrets(text.encode(), forest, 0.5)) == secret for text, secret in secret_scan.example_findings(600, seed=99)]
    assert sum(right) >= 0.95 * len(right)
    # The token is made up for this test.
    text = 'é token = "0123456789abcdef0123456789abcdef01234567" and internationalisation2'
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words")], "doc_id long, text string")
    found = secret_scan.scan_secrets(docs, forest).collect()
    assert [(r.doc_id, text.encode()[r.start:r.start + r.length][:4]) for r in found] == [(1, b"0123")]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    assert clean == {1: 'é token = "[SECRET]" and internationalisation2', 2: None, 3: "", 4: "plain words"}


def test_each_kind_of_secret_is_found_and_harmless_values_are_not(spark):
    # All credentials are made up for this test, and its lines are none of those trained on.
    pick = random.Random(5)
    mixed = lambda k: "".join(pick.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=k))
    hexes = lambda k: "".join(pick.choices("0123456789abcdef", k=k))
    nouns = "correct horse battery staple purple monkey river mountain copper lantern window garden thunder orbit maple rocket".split()
    secrets = {
        "named token": lambda: f'The client sends token = "{hexes(40)}" with each call.',
        "cloud key": lambda: f"We deployed with AKIA{mixed(16).upper()} in region two.",
        "prefixed token": lambda: f"push it using ghp_{mixed(36)} and then log out",
        "database address": lambda: f"DATABASE_URL=postgresql://app:{mixed(12)}@db.internal:5432/prod",
        "passphrase": lambda: f'password = "{" ".join(pick.sample(nouns, 4))}"',
        "password": lambda: f"export ADMIN_PASSWORD='{pick.choice(nouns).title()}!{pick.randrange(10, 9999)}'",
    }
    others = {
        "commit": lambda: f"fixed in commit {hexes(40)} last week",
        "uuid": lambda: f"request id {hexes(8)}-{hexes(4)}-{hexes(4)}-{hexes(4)}-{hexes(12)} failed",
        "label": lambda: f'"password": "{pick.choice(("Enter your new password", "Please enter the password", "Forgot your password?"))}"',
        "placeholder": lambda: "mysql://user:password@localhost/test",
        "address": lambda: f"see https://news.example.org/{pick.randrange(2000, 2030)}/{'-'.join(pick.sample(nouns, 4))}-{pick.randrange(99999)}",
        "prose": lambda: f"The secret: {' '.join(pick.sample(nouns, 5))}.",
    }
    forest = secret_scan.train_forest(spark)
    found = {kind: sum(bool(secret_scan.find_secrets(line().encode(), forest, 0.5)) for _ in range(100)) for kind, line in (secrets | others).items()}
    assert all(found[kind] >= 90 for kind in secrets) and all(found[kind] <= 5 for kind in others), found


def test_frequent_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Zebra zebra, été a ZEBRA lion's lion"), (2, None), (3, ""), (4, "ox " * 9 + "apple")], "doc_id long, text string")
    assert secret_scan.frequent_words(docs) == ["zebra", "lion", "apple"]
    assert secret_scan.frequent_words(docs, share=2) == ["zebra"]
    assert secret_scan.frequent_words(docs.limit(0)) == []


def test_short_secrets_with_a_name(spark):
    forest = secret_scan.train_forest(spark)
    found = lambda text: [text.encode()[a:b].decode() for a, b, _ in secret_scan.find_secrets(text.encode(), forest, 0.5)]
    # All credentials are made up for this test.
    assert found('password = "Tr0ub4dor&3"') == ["Tr0ub4dor&3"]
    assert found("é {'db_passwd': 'Kx7!pq2Z'}, user=me") == ["Kx7!pq2Z"]
    assert found("secret=hG5$kk9w&page=2.") == ["hG5$kk9w"]
    for text in ("password: required", "The author: Smith", 'access = "public"', "token: ${TOKEN}", "secret: the way to go"):
        assert found(text) == []


def test_archives_round_trip(spark):
    long = "<p>" + "ä" * 600 + "</p>"
    rows = [(1, "http://a.example/\r\nX: y", long), (2, None, long), (-3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "", "")]
    rows += [(100 + i, "u", f"<html>page {i} {long * 3}</html>") for i in range(400)]
    path = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        raw, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert row.refers_to == (2 if page in (1, -3) else None) and (row.payload == raw if row.refers_to is None else row.payload is None)


def test_archives_begin_anew_at_their_size(spark):
    pick = random.Random(3)
    rows = [(i, "u", "<p>" + "".join(pick.choices("abcdefgh <>", k=5000)) + "</p>") for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    path = work_path(spark, "archives")
    warc.write_archives(pages, path, most=400_000)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    assert len(files) > 2 and all(len(f) <= 400_000 + len(warc.SEPARATOR) for f in files)
    assert all(int.from_bytes(f[:4], "little") == warc.DICTIONARY_MAGIC for f in files)
    assert {(r.page_id, bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()} == {(i, html) for i, _, html in rows}
    empty = work_path(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_archives_are_refused():
    # Damaged on purpose for this test.
    record = warc.write_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    frame = zstandard.compress(record)
    assert [r.kind for r in warc.read_archive(frame + warc.SEPARATOR.encode())] == ["response"]
    for bad in (frame[:-3], zstandard.compress(record[:-1]), zstandard.compress(record + record), zstandard.compress(b"no header"), frame + b"x"):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.read_archive(bad))


def test_chats_of_all_layouts_round_trip(spark):
    # The turns are made up for this test; their texts hold the template's own marks.
    marks = "a<|end|>b<||<|turn:user|>é"
    turns = [("user", marks), ("assistant", marks), ("to|ol%", ""), ("assistant", "x")]
    records = {
        1: {"messages": [{"role": r, "content": t} for r, t in turns]},
        2: {"conversations": [{"from": "human", "value": marks}, {"from": "gpt", "value": "ok"}]},
        3: {"prompt": marks, "response": None}, 4: {"instruction": "a", "output": marks}, 5: {"other": 1},
    }
    rows = [(i, json.dumps(r)) for i, r in records.items()] + [(6, None), (7, "{"), (8, "[]")]
    chats = chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")))
    got = {r.conv_id: r for r in chats.select("conv_id", chat_format.read_turns(chats.formatted).alias("turns"),
                                              chat_format.loss_text(chats.formatted, chats.loss).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == turns and got[1].loss == marks + "x"
    assert [tuple(t) for t in got[2].turns] == [("user", marks), ("assistant", "ok")]
    assert [tuple(t) for t in got[3].turns] == [("user", marks), ("assistant", "")]
    assert got[4].loss == marks
    assert all(got[i].turns is None for i in (5, 6, 7, 8))


def test_long_chats_are_read_whole(spark):
    # Made up for this test: a very long text, and many short ones.
    rows = spark.range(0, 2, 1, 1).withColumn("more", F.least("id", F.lit(0)).cast("int")).selectExpr("id as conv_id", """case id
        when 0 then concat('{"prompt": "a \\\\" : b", "response" : "', repeat('x', 21000000 + more), '"}')
        else concat('{"conversations": [', array_join(array_repeat('{"from": "gpt", "value": "<|é345678"}', 5000 + more), ','), ']}') end as record""")
    got = {r.conv_id: r for r in chat_format.chat_digests(rows).collect()}
    assert [(got[i].n_turns, got[i].loss_chars) for i in range(2)] == [(2, 21_000_000), (5000, 45_000)]
    assert got[0].loss_sha256 == hashlib.sha256(b"x" * 21_000_000).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("<|é345678".encode() * 5000).hexdigest()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        chat_format.chat_digests(rows.where("conv_id = 0").selectExpr("conv_id", "left(record, 20999999) as record")).collect()


def test_pipeline_drops_and_cleans_what_it_should(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in out.collect()}
    assert out.columns == ["doc_id", "ids", "offsets"] and 0.8 * len(docs) < len(kept) < len(docs)
    assert kept <= docs.keys()


def test_pipeline_keeps_clean_documents_without_labels(spark, tmp_path):
    """Small made-up documents, one for each thing that a stage must drop or clean."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(3, 9))) for _ in range(800)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    question, base, token = prose(30), prose(120), "".join(pick.choices("0123456789abcdef", k=40))
    texts = {1: prose(80), 2: base, 3: base + " end", 4: f"{prose(20)} {question} {prose(20)}", 5: f"{prose(20)}\napi_key = {token}\n{prose(20)}",
             6: "ქართული ენა არის", 7: "123 456 !!", 8: None, 9: ""}
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2, 5, 6}
    coder = Vocabulary(spark).load()
    decoded = {i: coder.decode(np.array(r.ids)).tobytes().decode() for i, r in rows.items()}
    assert all(decoded[i] == texts[i] for i in (1, 2, 6)) and token not in decoded[5] and "api_key" in decoded[5]

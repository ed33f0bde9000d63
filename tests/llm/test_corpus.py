"""Corpus operators on small rows: nulls, empty and long texts, ties, repeated rows, clashing columns.

All names, numbers and addresses in these texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe, decontaminate, licenses, pii, quality, repeats, shards, simhash, token_counts, warc
from kestrel.session import work_path

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PROSE = "a quick survey of old river towns shows that most of them grew where two roads met near a bridge or a ford".split()
TEXTS = [
    None, "", " \n\t ", "a", "The end.", "The end.", "naïve 日本語 🤖 \x1c ǅ", "x" * 3000, "<|endoftext|> I'll stay<|endoftext|>",
    " ".join(PROSE), " ".join(PROSE).upper(), "ab" * 400, " ".join(PROSE * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, a null and a repeated key, and columns with the names that operators add."""
    rows = [(i, t, i, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "a", 3, "x", 1), (None, "The end.", 9, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, content long, ids string, shard int")


def test_token_counts_and_cache(spark, docs):
    library, cache = Tokenizer.from_file(WORDS), work_path(spark, "counts")
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for _ in range(2):
        got = token_counts.count_tokens(docs, WORDS, cache, fold_space=True).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want
        stored = spark.read.parquet(cache).count()
    assert stored == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_repeated_words_are_encoded_once(spark, docs):
    """Counts by word equal those of whole texts, special strings and combining marks included."""
    library, encoded = Tokenizer.from_file(WORDS), []

    class Recorder:
        def encode_batch_fast(self, texts, add_special_tokens):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    # Made-up texts for the test.
    texts = ["", " ", "it's it's <|endoftext|> a<|startoftext|>b", " e\u0301 \u0301e  \u00c9 ", "\u4f60\u597d\u3000\u4f60 x\u00a0y \u0130 \u03a3\u03a3", "it's 2027, it's"]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts._lengths_by_word(Recorder(), pa.array(["cut", *texts])[1:]).tolist() == want
    assert len(encoded) == len(set(encoded))
    whole, apart = (token_counts.count_tokens(docs, WORDS, work_path(spark, "counts"), **{how: True}) for how in ("fold_space", "by_word"))
    assert sorted(map(str, whole.collect())) == sorted(map(str, apart.collect()))


def test_bpe_equals_library_and_round_trip(docs):
    library = Tokenizer.from_file(BYTES)
    for r in bpe.decode(bpe.encode(docs, BYTES), BYTES).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_quality_counts_and_rules(spark, docs):
    assert quality.text_counts("a b c d e a b c d e\nx\nx\n")[:5] == (12, 12, 0, 1, 10)
    rng = random.Random(1)
    prose = lambda: " ".join(rng.sample(PROSE, 18))
    rows = [(i, prose() if i % 3 else " ".join(w + "$#" for w in prose().split())) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string")
    labels = labelled.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality")).where("doc_id < 400")
    held_out = quality.judge(labelled, labels).where("doc_id >= 400").collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in held_out)
    assert quality.keep_good(labelled, labels).count() == 400
    assert quality.judge(docs, labels.limit(0)).count() == docs.count()


def _check_repeats(docs):
    """Removed passages equal those found by comparing all runs of all texts."""
    size, low = repeats.LENGTH, {}
    rows = [(10**9 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for key, text in rows:
        for p in range(len(text) - size + 1):
            low[text[p : p + size]] = min(key, low.get(text[p : p + size], key))

    def kept(key, text):
        gone = bytearray(len(text))
        for p in range(len(text) - size + 1):
            if low[text[p : p + size]] < key:
                gone[p : p + size] = b"\1" * size
        return bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", gone))

    got = sorted((10**9 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted((k, *kept(k, t)) for k, t in rows)


def test_repeats_equal_brute_force(docs):
    _check_repeats(docs)


def test_common_passages_are_settled_where_they_are_cut(spark):
    """One text of many sends a passage that all share; the texts are made up for the test."""
    rng = random.Random(4)
    words = lambda n: " ".join(rng.sample(PROSE, n))
    passage = f"{words(15)}. {'Is so. ' * 40}{words(15)}."
    texts = [f"{words(12)} {passage} {words(i % 12)}" for i in range(120)]
    keys = [np.unique(repeats._short(repeats.run_keys(t.encode()))) for t in texts]
    numbers = pa.array(range(120), pa.int64())
    batch = pa.RecordBatch.from_arrays([numbers, numbers, pa.array(texts), pa.array(keys, pa.list_(pa.int32())), pa.array([True] * 120)], ["owner", "content", "text", "keys", "first"])
    sent = pa.Table.from_batches(repeats._cut([batch])).to_pylist()
    assert {r["owner"] for r in sent if r["bytes"] and b"Is so. " * 8 in r["bytes"]} == {0}

    odd = [(None, texts[3]), (None, texts[4] + " x"), (7, texts[5] + " y"), (7, texts[7]), (200, None), (201, ""), (202, "Is so. " * 90), (203, "so. Is " * 90)]
    _check_repeats(spark.createDataFrame([*enumerate(texts), *odd], "doc_id long, text string").coalesce(2))


def test_personal_data(spark, docs):
    trees = pii.train(spark)
    text = "Mail ann@mail.example.com or +1 (555) 010-9999, host 192.0.2.7, card 4111 1111 1111 1111. Call (555) 010-2345 in 2019-10-11."
    assert [text[a:b] for _, a, b in pii.strict_spans(text)] == ["ann@mail.example.com", "+1 (555) 010-9999", "192.0.2.7", "4111 1111 1111 1111"]
    strict, spans = pii.all_spans(text, trees)
    assert set(strict) < set(spans) and "(555) 010-2345" in [text[a:b] for _, a, b in spans]
    kinds, rows, truth = pii._training_rows(7)
    chosen = trees.score(rows) >= np.array([trees.limits[k] for k in kinds])
    assert truth[chosen].mean() > 0.97 and chosen[truth].mean() > 0.7
    same = pii.redact(docs, trees=trees)
    assert sorted(same.collect(), key=str) == sorted(docs.collect(), key=str)


def test_spelled_out_addresses(spark):
    """The addresses are made up for the test."""
    trees = pii.train(spark)
    for address in ("tom.reed at acme[dot]com", "tom.reed at acme.com", "TOM AT ACME DOT COM"):
        text = f"write to {address}, please"
        assert [text[a:b] for _, a, b in pii.all_spans(text, trees)[1]] == [address]
    assert pii.all_spans("They stayed at home. Then they met at school. Nobody came.", trees)[1] == []


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example.com/x", "p" * 2000), (2, "http://b.example.com/", "p" * 2000), (3, None, None), (4, "http://[bad", "small"), (5, "http://a.example.com/x", "small")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), work_path(spark, "warc")
    warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for key, _, html in rows:
        own = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
    index = warc.CaptureIndex(spark, folder)
    assert sorted(r[0] for r in index.lookup("http://A.example.com/x")) == [1, 5] and index.lookup("http://c.example.com/") == []


def test_simhash_groups_equal_brute_force(spark, docs):
    rng = random.Random(2)
    base = [rng.choice(PROSE) + str(rng.randint(0, 99)) for _ in range(400)]
    near = [(100 + i, " ".join(base[:i] + base[i + 1 :])) for i in range(0, 60, 2)]
    rows = docs.select("doc_id", "text").where("doc_id is not null").distinct().unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    got = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    keys = sorted(got)
    prints = np.array([got[k].fingerprint for k in keys]).view(np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(keys))
    for _ in keys:
        label = np.array([label[row].min() for row in linked])
    assert [got[k].component_id for k in keys] == [keys[i] for i in label]
    assert len(set(label)) < len(keys) - 10
    assert simhash.keep_one(rows.union(rows)).count() == len(set(label))


def test_shards_hold_every_row_once(docs):
    written = shards.write_shards(docs, work_path(docs.sparkSession, "shards"), shards=4, bucket_bytes=2000)
    assert sorted(written.select("doc_id", "text").collect(), key=str) == sorted(docs.select("doc_id", "text").collect(), key=str)
    slots = [sorted(r.slot for r in written.collect() if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, "which seven small islands lie north of the great southern harbour and who first drew a chart of them"), (2, None), (3, "word")], "item_id long, text string")
    item = items.first().text
    other = item.replace("small", "little").replace("great", "large")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(50, " ".join(PROSE * 9) + " " + item), (51, other + " " + " ".join(PROSE))], "doc_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(rows, items).collect()) == [(50, 1), (51, 1)]
    assert decontaminate.remove_leaks(rows, items).count() == docs.count()
    assert decontaminate.find_leaks(rows, items.limit(0)).count() == 0


def test_widely_leaked_item_beside_rare_pairs(spark):
    common = "which seven small islands lie north of the great southern harbour"
    rare = "name every metal that melts below the boiling point of water and tell how each one of them was first found"
    items = spark.createDataFrame([(1, common), (2, rare)], "item_id long, text string")
    texts = [common] * 3000 + [f"{common} {' '.join(rare.split()[:9])}"]
    found = decontaminate.find_leaks(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), items)
    assert found.where("item_id = 1").count() == len(texts) and found.where("item_id = 2").count() == 0


def test_licenses_on_held_out_notices(spark, docs):
    rows = spark.createDataFrame([(1, "Some prose.\nReleased under the MIT License."), (2, " ".join(PROSE)), (3, "Licensed under the Zorblax License, version 7."), (4, None)], "doc_id long, text string")
    model = licenses.train(docs)
    found = licenses.scan_licenses(rows, model=model).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 2, "mit"), (3, 1, "unknown")]


def test_other_licenses_stay_unknown(spark, docs):
    texts = ["Licensed under the Zorblax License, Version 2.0.", "Released under the Quux License.", "Licensed under the Apache License, Version 2.0."]
    model = licenses.train(docs)
    assert any(0.5 < limit < 1 for limit in model.limits.values())
    found = licenses.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), model=model).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(0, "unknown"), (1, "unknown"), (2, "apache")]


def test_licenses_inside_long_lines(spark, docs):
    long = [" ".join([*PROSE * n, notice, *PROSE * n]) for n in (2, 7) for notice in ("Released under the MIT License.", "Licensed under CC BY-SA 4.0.", "All rights reserved.")]
    rows = spark.createDataFrame([*enumerate(long), (6, " ".join(PROSE * 20)), (7, f"{long[0]} {long[1]}")], "doc_id long, text string")
    found = licenses.scan_licenses(rows, model=licenses.train(docs)).collect()
    want = [(i, f) for i, f in enumerate(["mit", "cc-by-sa", "reserved"] * 2)] + [(7, "cc-by-sa"), (7, "mit")]
    assert sorted((r.doc_id, r.family) for r in found) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        token_counts.count_tokens(none, WORDS, work_path(spark, "counts")), bpe.encode(none, BYTES), quality.judge(none, labels),
        repeats.remove_repeats(none), simhash.near_duplicates(none), shards.write_shards(none, work_path(spark, "shards")),
    ):
        assert result.count() == 0

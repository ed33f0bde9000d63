"""Mined phrases equal those of a plain count of all word runs."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kestrel.llm import phrases, queries

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, top=2000, longest=5):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(AZ)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if seen[p[i : i + k]] <= a}
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, k = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Texts where frequent phrases lie side by side, apart, and across piece ends."""
    rng, out = random.Random(6), []
    known = ["New York City", "as soon as possible", "é è", "in the long run of things", "a a a a a a"]
    for _ in range(400):
        parts = [rng.choice(known) if rng.random() < 0.3 else rng.choice("xyzuvw") * rng.randint(1, 3) for _ in range(30)]
        out.append((rng.choice(["en", "en", None, "de"]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\x1c"]) for p in parts)))
    return out + [("en", None), ("en", ""), ("fr", " . "), ("en", "New York City " * 3000)]


@pytest.mark.parametrize("shards, bits", [(2, 20), (3, 6)])
def test_equals_plain_count(spark, rows, shards, bits):
    """Whatever the number of shards, and when most phrases share places in the small table."""
    docs = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, n int")
    got = phrases.mine_phrases(docs.repartition(4), least=40, top=30, shards=shards, table_bits=bits)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 40, 30)


def test_word_numbers_need_little_memory():
    """They depend on a word's bytes alone, wherever it lies, and take a few numbers per byte."""
    words = [f"{i}é" * (i % 4) for i in range(50_000)]
    array = pa.array(words)
    tracemalloc.start()
    found = phrases._hashes(array)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (phrases._hashes(array[::-1]) == found[::-1]).all() and len(set(found.tolist())) == len(set(words))
    assert phrases._hashes(pa.array(["", "7é7é7é"])).tolist() == [found[0], found[7]]
    assert peak < 30 * sum(len(w.encode()) for w in words)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.mine_phrases(docs).count() == 0


def test_query_over_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, queries.document_phrases(spark, f"{data_root}/odd").collect())) == plain_phrases(docs, 100)

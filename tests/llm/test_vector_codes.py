"""Vector codes equal those of plain rounds over all entries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kestrel.llm import queries, vector_codes


def plain_codes(x, parts, size, rounds):
    """Codes, distances and codebooks by comparing everything in every round."""
    n, width = len(x), x.shape[1] // parts
    books = [x[:size, p * width : (p + 1) * width].copy() for p in range(parts)]
    for step in range(rounds + 1):
        own, far = np.zeros((n, parts), int), np.zeros((n, parts), int)
        for p, book in enumerate(books):
            part = x[:, p * width : (p + 1) * width]
            all_far = ((part[:, None, :] - book[None]) ** 2).sum(2)
            own[:, p], far[:, p] = all_far.argmin(1), all_far.min(1)
            if step < rounds:
                for e in set(own[:, p]):
                    book[e] = part[own[:, p] == e].sum(0) // (own[:, p] == e).sum()
    return own, far, np.array(books)


@pytest.mark.parametrize("spread", [0.002, 1.0, 9000.0])
def test_equals_plain_rounds(spark, spread):
    """Few whole values bring many ties; large ones pass the exact range of double products."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * spread).astype(np.float32)
    vectors[50:80] = vectors[20]
    bad = [(-1, None, 0), (-2, [], 0), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (-4, [float("nan")] * 6, 0), (-5, [float("-inf")] * 6, 0)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + bad
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int").repartition(3)
    found = vector_codes.compress_vectors(table, keep=["x"], parts=2, size=20, rounds=4)
    got = sorted(found.rows.collect(), key=lambda r: r.vec_id)
    own, far, books = plain_codes(np.floor(vectors.astype(float) * 1024).astype(int), 2, 20, 4)
    assert [r.x for r in got] == [i % 3 or None for i in range(300)]
    assert np.array_equal([r.entries for r in got], own) and np.array_equal([r.far for r in got], far)
    assert np.array_equal(found.codebooks, books)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (2, [0.5, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = vector_codes.compress_vectors(table, parts=2, rounds=1)
    assert found.codebooks.shape == (2, 3, 1) and all(r.far == [0, 0] for r in found.rows.collect())
    assert vector_codes.compress_vectors(table.limit(0)).rows.count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table, parts=4)


def test_query_over_odd_rows(spark, data_root):
    rows = [r for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").orderBy("vec_id").collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    own, far, books = plain_codes(np.floor(np.array([r.embedding for r in rows], float) * 1024).astype(int), 4, 256, 4)
    errors, labels = far.sum(1), np.array([-1 if r.label is None else r.label for r in rows])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(r.vec_id, bytes(own[i].tolist()).hex(), errors[i], errors[labels == labels[i]].sum(), digest) for i, r in enumerate(rows)]
    assert sorted(map(tuple, queries.embedding_codes(spark, f"{data_root}/odd").collect())) == want

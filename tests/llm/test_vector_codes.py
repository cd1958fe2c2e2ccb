"""Vector codes against a version that measures every entry."""

import numpy as np
import pytest

from fleetline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows, parts, entries, rounds):
    vectors = np.array([np.clip(np.floor(np.array(v, np.float32).astype(float) * 1024), -2**27, 2**27) for _, v in rows], np.int64)
    vectors = vectors.reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        gaps = [((vectors[:, p, None] - books[p]) ** 2).sum(-1) for p in range(parts)]
        codes = [g.argmin(1) for g in gaps]
        if not last:
            for p, k in np.ndindex(*books.shape[:2]):
                if (codes[p] == k).any():
                    books[p, k] = vectors[codes[p] == k, p].sum(0) // (codes[p] == k).sum()
    return [tuple(map(int, c)) for c in zip(*codes)], sum(g.min(1) for g in gaps), books


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_codes_equal_a_full_search(spark, spread):
    """With few different values there are many ties; with many, none."""
    random = np.random.default_rng(4)
    rows = [(i, (random.integers(-3, 3, 8) * spread + (random.normal(0, 1, 8) if spread > 1 else 0)).tolist()) for i in range(700)]
    rows += [(700, rows[0][1]), (701, [1e30, -1e30] * 4)]
    dropped = [(-5, None), (-4, [None] * 8), (-3, [float("nan")] * 8), (-2, [float("inf")] + [0.0] * 7), (-1, []), (900, [1.0])]
    table = spark.createDataFrame([(i, v, i % 3 or None, "c") for i, v in rows[::-1] + dropped], SCHEMA)
    found, books = vector_codes.compress_vectors(table, parts=2, entries=32, rounds=3)
    codes, errors, want = expected(rows, 2, 32, 3)
    assert (books == want).all()
    assert sorted((r.vec_id, r.label, tuple(r.code), r.error) for r in found.collect()) == [
        (i, i % 3 or None, c, int(e)) for (i, _), c, e in zip(rows, codes, errors)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [0.0, 1.0], 1, "c"), (2, [0.0, 1.0], 1, "c"), (None, [5.0, 1.0], 1, "c")], SCHEMA)
    found, books = vector_codes.compress_vectors(table, parts=2)
    assert books.shape == (2, 3, 1) and sorted(tuple(r.code) for r in found.collect()) == [(0, 0), (0, 0), (2, 0)]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table, parts=4)

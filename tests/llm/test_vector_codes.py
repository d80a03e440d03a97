"""Vector codes against a plain search through all codebook entries, on invented vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkrecon.llm.vector_codes import compress_embeddings, nearest, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows: list[tuple]) -> Counter:
    """Rows that the query returns, found entry by entry."""
    ok = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows if ok(v))
    width = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda part, book: min((apart(part, entry), k) for k, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[near(cut(v, p), book)[1]].append(cut(v, p))
            for k, found in groups.items():
                book[k] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    coded = []
    for i, v, label in kept:
        best = [near(cut(v, p), book) for p, book in enumerate(books)]
        coded.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
    by_label = Counter()
    for _, _, error, label in coded:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return Counter((i, code, error, by_label[label], digest) for i, code, error, label in coded)


@pytest.mark.parametrize("count", [5, 300])
def test_codes_match_brute_force(spark, scratch, count):
    rng = np.random.default_rng(count)
    vectors = np.round(rng.normal(size=(count, 16)), rng.integers(0, 3)).astype(np.float32)
    vectors[count // 2 :: 3] = vectors[1]  # a third of the later rows are equal
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "kept") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, None), (901, [float("nan")] * 16, 1, None), (902, [None] + [1.0] * 15, 1, None), rows[2]]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    assert Counter(map(tuple, compress_embeddings(spark, scratch).collect())) == brute_force(rows)


def test_trie_finds_the_nearest_entry():
    rng = np.random.default_rng(4)
    parts = np.unique(rng.integers(-3, 3, (3000, 6)), axis=0)
    entries = rng.integers(-3, 3, (16, 6))
    apart = ((parts[:, None] - entries[None]) ** 2).sum(2)
    index, distance = nearest(parts, entries)
    assert (index == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_odd_tables(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert compress_embeddings(spark, scratch).count() == 0
    uneven = spark.createDataFrame([(1, [0.5] * 8, 1, ""), (2, [0.5] * 16, 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="one length"):
        whole_vectors(uneven, "embedding", 4096, parts=8)

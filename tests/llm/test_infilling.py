"""Fill-in-the-middle against plain slicing, on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrecon.llm.infilling import UnitIndex, fill_in_middle, rearrange_documents, restored, unit_widths


def expected(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return (n, "spm", a, b - a, s + p + m) if h[3] % 100 < 20 else (n, "psm", a, b - a, p + s + m)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab <>PSM\né語😀", k=rng.randrange(60))) for _ in range(300)]
    texts += ["", None, "a <P> b", "<S>", "x" * 300_000]
    # Further columns carry names that the operator uses itself.
    out = [(i, t, "units", i) for i, t in enumerate(texts)]
    return [*out, out[5], (None, "no id", "units", 0)]


def test_output_matches_slicing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut int")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    seen = set()
    for r in made:
        text = r["row"]["text"] or ""
        assert tuple(r[1:6]) == expected(r["row"]["doc_id"], text) and r["back"] == text
        seen.add(r["form"])
    assert seen == {"plain", "psm", "spm"}


def test_cuts_fall_between_words(spark):
    docs = spark.createDataFrame([(i, "one two  three, four") for i in range(50)], "doc_id long, text string")
    for r in fill_in_middle(docs, percent=100, suffix_first=0, unit=r"\w+").collect():
        assert r["units"] == 4 and r["prefix_chars"] in (0, 3, 7, 14, 20)
        assert r["prefix_chars"] + r["middle_chars"] in (0, 3, 7, 14, 20)


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for size in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = rng.integers(1, 9, size)
        ends = [0, *np.cumsum(widths).tolist()]
        index = UnitIndex(widths)
        assert [index.place(rank) for rank in range(size + 1)] == ends
    assert unit_widths("a bc!", r"\w+").tolist() == [1, 3, 1]


def test_all_documents_and_none(spark, medium_dir, scratch):
    found = {r["doc_id"]: r for r in rearrange_documents(spark, medium_dir).collect()}
    texts = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        n, form, prefix, middle, output = expected(doc_id, text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert tuple(found[doc_id]) == (doc_id, n, form, prefix, middle, *digests)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert rearrange_documents(spark, scratch).count() == 0

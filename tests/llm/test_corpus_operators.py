"""Corpus operators against brute force, on small invented rows with NULLs, repeats and ties."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkrecon.llm import fingerprints, mixing, neardup, packing, pii, quality, repeats, suffixes, topk, warc
from sparkrecon.llm.common import in_small_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, target string"


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near copies, copies, a shared passage, a repeated row and empty texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=60))
    texts += [texts[3], texts[3], texts[4] + " end", f"{texts[5]} {shared}", f"{shared} ß {texts[6]}", "", "  ", None]
    out = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), 7, "kept") for i, t in enumerate(texts)]
    return [*out, out[0], (None, "no id here", None, "b", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text: str | None) -> int:
    w = (text or "").lower().split()
    parts = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    prints = [simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    ids = defaultdict(list)
    for g, r in zip(group, rows, strict=True):
        ids[g].append(r[0])
    lowest = {g: min((i for i in found if i is not None), default=None) for g, found in ids.items()}
    want = Counter((r[0], p, lowest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = neardup.near_duplicates(docs).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in found) == want
    kept = neardup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)
    assert neardup.near_duplicates(nothing).count() == 0


def test_mix_meets_targets(docs, rows, nothing):
    taken = mixing.mix(docs, docs["source"], F.char_length("text"), docs["doc_id"]).collect()
    assert len(taken) == len(rows) and all(0 <= r["copies"] <= 2 for r in taken)
    sizes, targets, got = Counter(), {}, Counter()
    for r in taken:
        source = r["row"]["source"]
        sizes[source] += r["size"]
        targets[source] = r["target"]
        got[source] += r["copies"] * r["size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    longest = max(r["size"] for r in taken)
    assert all(t <= 2 * sizes[s] and abs(got[s] - t) <= longest for s, t in targets.items())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 40)).astype(float)
    vectors[7] = vectors[8]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in topk.top_k(table.where("vec_id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert found[q] == [(i, scores[i]) for i in order]
    values = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in values.select(topk.scaled(F.col("v"))).collect()] == [[32.0, -1.0], None, None, None]


def test_archives_round_trip(spark, scratch):
    big = "<p>ü</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/\r\nx", big), (5, None, big), (2, "u", "small"), (3, "u", "small"), (4, "u", None)], "page_id long, url string, html string")
    warc.register(spark)
    warc.revisits(pages).write.format("warc").mode("append").save(f"{scratch}/w")
    back = spark.read.format("warc").load(f"{scratch}/w")
    rows = {r["record_id"]: r for r in back.collect()}
    assert bytes(rows["urn:page:5"]["payload"]) == big.encode() and len(rows) == 5
    assert rows["urn:page:1"]["refers_to"] == "urn:page:5" and rows["urn:page:1"]["payload"] is None
    assert rows["urn:page:1"]["payload_length"] == len(big.encode())
    assert [r["record_id"] for r in back.where("record_type = 'revisit'").collect()] == ["urn:page:1"]


def test_classifier_learns_and_takes_odd_rows(spark, docs):
    rng = random.Random(1)
    make = lambda good: " ".join(rng.choices("sun tree river stone".split() if good else "WIN $$$ FREE !!!".split(), k=30))
    texts = [(i, make(i % 2), 10) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None)], "doc_id long, quality int")
    model = quality.train(table, labels, "quality", ["n_chars"])
    scored = quality.with_score(table.where("doc_id >= 100"), model, ["n_chars"]).collect()
    assert all((r["score"] > 0.5) == bool(r["row"]["doc_id"] % 2) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in quality.with_score(docs, model, ["n_chars"]).collect())


def test_words_hash_alike_in_blocks(monkeypatch):
    text = np.frombuffer(" ".join(["some", "words", "of", "any", "length" * 9] * 50).encode(), np.uint8)
    whole = quality.word_hashes(text)
    for size in (1, 7, 64):
        monkeypatch.setattr(quality, "BLOCK_BYTES", size)
        assert all((a == b).all() for a, b in zip(quality.word_hashes(text), whole, strict=True))
    assert len(whole[0]) == 250 and len(np.unique(whole[0])) == 5 and len(quality.word_hashes(text[:0])[0]) == 0


def test_packing_is_gapless(docs, rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    packed = packing.pack(packing.tokenized_pieces(docs, vocabulary, 128), 128).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in packed:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    for doc_id, text, *_ in rows[1:-2]:
        assert [t for _, ids in sorted(texts[doc_id]) for t in ids] == [*encode(text or ""), 0]


def test_last_stage_returns_token_ids(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    packed = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    assert packed == {1: [*tokenizer.encode("some words").ids, 0], 2: [0]}


def test_both_encoders_give_the_same_ids():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u180e", "\u200b", "\u0301", "a", "word", "É", "'s", "7", "!", "<|endoftext|>", "語"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
    assert encoder.fast is not None
    encoder.fast = None
    assert encoder.encode("a word") == np.array(encoder.tokenizer.encode("a word").ids, "<u4").tobytes()


def test_long_texts_come_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    in_small_batches(spark)
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long "), 20_000).alias("text"))
    found = texts.mapInArrow(measure, "rows long, size long").collect()
    assert sum(r["rows"] for r in found) == 300
    assert max(r["size"] for r in found) < 4_000_000


def test_packing_takes_marks_and_long_runs(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts: a document mark inside a text, and a very long run of blanks.
    docs = spark.createDataFrame([(1, "a<|endoftext|>b"), (2, " " * 2_000_000)], "doc_id long, text string")
    pieces = packing.tokenized_pieces(docs, vocabulary)
    (short,) = pieces.where("doc_id = 1").collect()
    assert np.frombuffer(short["ids"], "<u4").tolist() == [64, 50256, 65, 0]
    assert pieces.where("doc_id = 2").agg(F.sum("length")).first()[0] == 2_000_001


def test_suffix_arrays_match_sorting():
    rng = random.Random(3)
    for _ in range(300):
        text = np.array([rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 50))])
        assert list(suffixes.suffix_array(text)) == sorted(range(len(text)), key=lambda i: list(text[i:]))


def test_repeated_passages_match_brute_force(docs, rows, nothing):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for row, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[row[0], len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()] += 1
    found = repeats.without_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found) == want
    assert repeats.without_repeats(nothing).count() == 0


def test_fingerprints(docs):
    marked = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    by_text = defaultdict(set)
    for r in marked.collect():
        by_text[r["text"]].add(tuple(r["fingerprint"]))
    assert all(len(v) == 1 for v in by_text.values())
    values = sorted({v for s in by_text.values() for v in s})
    apart = lambda a, b: sum(((x ^ y) % (1 << 64)).bit_count() for x, y in zip(a, b, strict=True))
    want = {(a, b) for a in values for b in values if apart(a, b) <= 20}
    pairs = fingerprints.find_within(marked, marked, 20).collect()
    assert len(pairs) == len(want) and {(tuple(p[0]), tuple(p[1])) for p in pairs} == want


@pytest.mark.parametrize(
    "text,shown",
    # Invented identifiers.
    [
        ("mail jane [at] example [dot] com now", [("email", "jane [at] example [dot] com")]),
        ("jane.doe at example dot com", [("email", "jane.doe at example dot com")]),
        ("call +1 (202) 555-0143 today", [("phone", "+1 (202) 555-0143")]),
        ("jоhn@exаmple.com", [("email", "jоhn@exаmple.com")]),
        ("host 192[.]168[.]1[.]1", [("ip", "192[.]168[.]1[.]1")]),
        ("write to john at example.com today", [("email", "john at example.com")]),
        ("plus-one-four-one-five-five-five-five-zero-one-two", [("phone", "plus-one-four-one-five-five-five-five-zero-one-two")]),
        ("dial +1 415 555 01 two.", [("phone", "+1 415 555 01 two")]),
        ("we met at home dot the end", []),
        ("look at example.com for details", []),
        ("I work at example.com", []),
        ("Contact us. We are at example.com", []),
        ("my mail: jane at example.com", [("email", "jane at example.com")]),
        ("jane.doe7 at example.com", [("email", "jane.doe7 at example.com")]),
        ("jo at a dot b dot c dot d dot e dot f dot g dot com", [("email", "jo at a dot b dot c dot d dot e dot f dot g dot com")]),
        ("999.1.1.1 and 4539 1488 0343 6468", []),
    ],
)
def test_personal_data(text, shown):
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in pii.spans_of(text)] == shown

"""Remove every passage of a given length that also stands anywhere else.

A string of 200 bytes repeats if two suffixes of the corpus share their first 200 bytes, so
suffix arrays find all repeats. To keep equal strings together, each string is filed under
an anchor: the part of it with the smallest hash, which is the same part wherever the string
stands. Anchors that occur once need no further look. The surroundings of the others are
dealt into shards by anchor, and each shard sorts its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import in_small_batches
from sparkrecon.llm.suffixes import common_prefixes, suffix_array
from sparkrecon.sources.tables import read_table

#: Bytes of an anchor.
GRAM = 32
#: Text, repeated or not, for each shard.
SHARD_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = (1 << 26) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of strings of ``length`` bytes with one anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)))
    hashes = (sums[GRAM:] - sums[:-GRAM]) * _powers(_INVERSE, len(data) + 1)[: len(data) - GRAM + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    # The place in the low bits settles ties, the same way in equal strings.
    lowest = (hashes & np.uint64(~_PLACE & (1 << 64) - 1)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64(_PLACE))
    span, reach = length - GRAM + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if span > reach:
        lowest = np.minimum(lowest[: reach - span], lowest[span - reach :])
    first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    last = np.append(first[1:], len(lowest)) - 1
    places = (lowest[first] & np.uint64(_PLACE)).astype(np.int64)
    places += (first - places + _PLACE) // (_PLACE + 1) * (_PLACE + 1)
    return hashes[places].view(np.int64), first, last


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several distinct parts: which of its strings of ``length`` bytes stand twice."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.zeros(sizes.sum(), np.int32)
    begins = np.cumsum(sizes) - sizes
    text[np.setdiff1d(np.arange(len(text)), begins + sizes - 1, assume_unique=True)] = (
        np.frombuffer(b"".join(parts), np.uint8).astype(np.int32) + 1
    )
    before, shared = common_prefixes(text, suffix_array(text))
    left = np.repeat(begins + sizes - 1, sizes) - np.arange(len(text))
    twice = np.flatnonzero((shared >= length) & (left >= length))
    found = np.zeros(len(text), bool)
    found[twice] = found[before[twice]] = True
    return [found[b : b + s - length] for b, s in zip(begins, sizes, strict=True)]


def _ranges(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Places where strings of ``length`` bytes start that also start elsewhere.

    ``docs`` has ``id``, ``mark`` (a hash of the text) and ``text`` (no NULL). Returns ``id``,
    ``mark`` and ``spans``: byte ranges ``(first, past)`` of such starts. Texts are UTF-8;
    no string crosses from one text into another.
    """
    owner = f"id {docs.schema['id'].dataType.simpleString()}, mark long"

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(t.encode(), np.uint8), length) for t in batch["text"]]
            at = np.repeat(np.arange(len(batch)), [len(f[0]) for f in found])
            out = {n: np.concatenate([f[k] for f in found]) for k, n in enumerate(("key", "first", "last"))}
            yield pd.DataFrame({"id": batch["id"].to_numpy()[at], "mark": batch["mark"].to_numpy()[at], **out})

    # Anchors are found once to count them and once to look them up: cheaper than keeping them.
    filed = docs.mapInPandas(find_anchors, f"{owner}, key long, first int, last int")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    shared = filed.groupBy("key").count().where("count > 1").select("key")
    wanted = (
        filed.join(shared, "key")
        .withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
        .groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"))
        .agg(F.collect_set(F.struct("shard", "first", "last")).alias("wanted"))
    )

    def copy_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, mark, text, parts in zip(batch["id"], batch["mark"], batch["text"], batch["wanted"], strict=True):
                data = text.encode()
                rows += [(id_, mark, p["shard"], p["first"], data[p["first"] : p["last"] + length]) for p in parts]
            yield pd.DataFrame(rows, columns=["id", "mark", "shard", "first", "part"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        places: dict[bytes, list[int]] = {}
        for row, part in enumerate(shard["part"]):
            places.setdefault(bytes(part), []).append(row)
        # Equal parts repeat as a whole and are sorted once.
        distinct = list(places)
        found = repeated_starts(distinct, length)
        ids, marks, firsts = shard["id"].to_numpy(), shard["mark"].to_numpy(), shard["first"].to_numpy()
        out = []
        for part, starts in zip(distinct, found, strict=True):
            rows = places[part]
            for a, b in zip(*_ranges(starts | (len(rows) > 1)), strict=True):
                out += [(ids[r], marks[r], firsts[r] + a, firsts[r] + b) for r in rows]
        return pd.DataFrame(out, columns=["id", "mark", "first", "past"])

    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark"))
    parts = docs.join(wanted, same).select("id", "mark", "text", "wanted")
    parts = parts.mapInPandas(copy_parts, f"{owner}, shard int, first int, part binary")
    found = parts.groupBy("shard").applyInPandas(search, f"{owner}, first int, past int")
    return found.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "past")).alias("spans"))


def cut_out(text: str, spans: list, length: int) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs and what is left of a text."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.zeros(len(data) + 1, np.int64)
    for s in spans:
        edges[s["first"]] += 1
        edges[s["past"] - 1 + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return len(data), int(gone.sum()), len(_ranges(gone)[0]), data[~gone].tobytes()


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of each text once all its repeated passages are gone.

    Takes ``doc_id`` and ``text`` of ``docs`` and returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept``, the bytes that are left. Every byte that a repeated string
    covers goes, from all places where it stands; NULL texts are empty. A cut may part a
    multi-byte character, so ``kept`` is binary.
    """
    in_small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Both joins use the same columns of the same rows, so texts are shuffled once.
    rows = rows.withColumn("mark", F.xxhash64("text"))
    found = repeated_passages(rows, length)
    found = found.select(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), "spans")
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark")), "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        done = [cut_out(t, [] if s is None else s, length) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(done, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select(F.col("id").alias("doc_id"), cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that repeat are gone."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

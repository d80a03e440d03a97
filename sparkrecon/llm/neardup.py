"""Near-duplicate documents by SimHash and vantage-point trees.

Documents whose 64-bit fingerprints differ in a few bits form one group, directly or
through others. Two fingerprints within ``radius`` bits are within ``radius // 2`` bits on
one of their 32-bit halves, so each half gets a vantage-point tree of its own: a node splits
the fingerprints by their distance from a vantage point, and the triangle inequality says
which side can hold a neighbour. A fingerprint has one home shard and visits the others
that its search ball reaches; within a shard the same splitting goes on until few are left
to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import let, stored, words
from sparkrecon.llm.fingerprints import hex16, majority_bits
from sparkrecon.operators.components import connected_components
from sparkrecon.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Fingerprints that a shard is home to, on average; those that a comparison looks at.
SHARD_ROWS, LEAF_ROWS = 20_000, 256
#: The shared tree is built from at most so many sampled fingerprints, 32 for each shard.
SAMPLE_ROWS = 1 << 20


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included (no words: 0)."""

    def of(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle, F.lit(0))
        parts = lambda i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(shingle)])
        whole = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(parts(i)))
        return F.when(F.size(w) == 0, F.lit(0).cast("long")).otherwise(majority_bits(whole))

    return let(words(F.translate(text, UPPER, LOWER)), of)


def _split(halves: np.ndarray, mine: np.ndarray) -> tuple[np.uint32, int] | None:
    """A vantage point and a distance that part ``mine``; the most even of a few trials."""
    best, found = len(mine), None
    for place in np.linspace(0, len(mine) - 1, 5).astype(int):
        vantage = halves[mine[place]]
        apart = np.bitwise_count(halves[mine] ^ vantage)
        middle = int(np.median(apart))
        for cut in (middle, middle - 1):
            near = int((apart <= cut).sum())
            if 0 < near < len(mine) and max(near, len(mine) - near) < best:
                best, found = max(near, len(mine) - near), (vantage, cut)
    return found if best <= 0.9 * len(mine) else None


def build_tree(halves: np.ndarray, shards: int) -> list:
    """Nodes ``(vantage, cut, near, far)`` of a tree with about ``shards`` leaves.

    ``near`` and ``far`` are places in the list; a leaf is an integer, its shard's number.
    """
    nodes: list = [None]
    todo, leaves = [(0, np.arange(len(halves)), shards)], 0
    while todo:
        at, mine, parts = todo.pop()
        split = _split(halves, mine) if parts > 1 and len(mine) > 1 else None
        if split is None:
            nodes[at], leaves = leaves, leaves + 1
            continue
        near = np.bitwise_count(halves[mine] ^ split[0]) <= split[1]
        nodes[at] = (*split, len(nodes), len(nodes) + 1)
        nodes += [None, None]
        todo += [(nodes[at][2], mine[near], parts // 2), (nodes[at][3], mine[~near], parts - parts // 2)]
    return nodes


def visits(tree: list, halves: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: its number, the rows that may have a neighbour there, and which live there."""
    todo = [(0, np.arange(len(halves)), np.ones(len(halves), bool))]
    while todo:
        at, rows, home = todo.pop()
        if not len(rows):
            continue
        if isinstance(tree[at], int):
            yield tree[at], rows, home
            continue
        vantage, cut, near, far = tree[at]
        apart = np.bitwise_count(halves[rows] ^ vantage).astype(int)
        inner, outer = apart <= cut + reach, apart > cut - reach
        todo.append((near, rows[inner], (home & (apart <= cut))[inner]))
        todo.append((far, rows[outer], (home & (apart > cut))[outer]))


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each ``a`` and ``b``; ``parent`` names every row's smallest member."""
    while True:
        one, other = parent[a], parent[b]
        open_ = one != other
        if not open_.any():
            return parent
        a, b = a[open_], b[open_]
        low, high = np.minimum(one, other)[open_], np.maximum(one, other)[open_]
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def link_within(prints: np.ndarray, halves: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """For each row of a shard, the first row of its group.

    Every row that lives here is compared with all rows that the triangle bounds leave.
    """
    parent, reach = np.arange(len(prints)), radius // 2
    todo = [(np.flatnonzero(home), np.arange(len(prints)))]
    while todo:
        mine, seen = todo.pop()
        split = _split(halves, mine) if len(mine) > LEAF_ROWS else None
        if split:
            vantage, cut = split
            own = np.bitwise_count(halves[mine] ^ vantage) <= cut
            apart = np.bitwise_count(halves[seen] ^ vantage).astype(int)
            todo += [(mine[own], seen[apart <= cut + reach]), (mine[~own], seen[apart > cut - reach])]
            continue
        step = max(1, (1 << 18) // max(len(seen), 1))
        for k in range(0, len(mine), step):
            part = mine[k : k + step]
            i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[seen][None, :]) <= radius)
            parent = _unite(parent, part[i], seen[j])
    return parent


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join every two fingerprints within ``radius`` bits.

    ``prints`` has one column of distinct longs. Groups are reported as stars, not as all
    of their pairs, so links grow with the rows.
    """
    name = prints.columns[0]
    total = prints.count()
    shards = max(1, min(total // SHARD_ROWS, SAMPLE_ROWS // 32))
    share = min(1.0, 32 * (shards + 8) / max(total, 1))
    sample = prints.sample(fraction=share, seed=7).limit(SAMPLE_ROWS).toPandas()[name].to_numpy(np.int64).view(np.uint64)
    trees = [build_tree(half, shards) for half in _halves(sample)] if len(sample) else [[0], [0]]
    reach = radius // 2

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[name].to_numpy(np.int64)
            for k, half in enumerate(_halves(values.view(np.uint64))):
                for shard, rows, home in visits(trees[k], half, reach):
                    yield pd.DataFrame({"half": k, "shard": shard, "print": values[rows], "home": home})

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["print"].to_numpy(np.int64)
        prints_ = values.view(np.uint64)
        half = _halves(prints_)[int(shard["half"].iloc[0])]
        root = link_within(prints_, half, shard["home"].to_numpy(bool), radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    sent = prints.mapInPandas(send, "half int, shard int, print long, home boolean")
    return sent.groupBy("half", "shard").applyInPandas(compare, "a long, b long")


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (prints >> np.uint64(32)).astype(np.uint32), prints.astype(np.uint32)


def group_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """The group of each fingerprint in ``prints`` (``doc_id``, ``fingerprint``).

    Returns ``fingerprint``, ``component_id`` (the smallest id that its links reach; NULL if
    there are only NULL ids) and ``keeper``: whether a document of that id has this fingerprint,
    which is so for one fingerprint of each group.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = F.min(F.struct(F.isnull("first_id"), "first_id", "fingerprint")).alias("first")
    return grouped.join(grouped.groupBy("root").agg(first), "root").select(
        "fingerprint",
        F.col("first.first_id").alias("component_id"),
        (F.col("fingerprint") == F.col("first.fingerprint")).alias("keeper"),
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id among all documents that links of at most ``radius``
    bits reach. Texts without words (NULL, empty, blank) have fingerprint zero and are
    linked like any other. Equal fingerprints are one node, so copies cost nothing extra.
    Rows with a NULL id take part; a group of nothing but such rows has a NULL component.
    """
    prints = stored(docs.select("doc_id", simhash(docs["text"], shingle).alias("fingerprint")), "simhash")
    groups = group_fingerprints(prints, radius)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest id."""
    # NULL ids take part under a number of their own, texts under a hash.
    by_id = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id")
    by_text = F.xxhash64("text").alias("mark")
    prints = stored(docs.select("doc_id", by_id, by_text, simhash(docs["text"], shingle).alias("fingerprint")), "simhash")
    keepers = group_fingerprints(prints, radius).where("keeper")
    keepers = keepers.select("fingerprint", F.coalesce("component_id", F.lit(-(1 << 63))).alias("id"))
    kept = prints.join(keepers, ["fingerprint", "id"]).groupBy("fingerprint", "id").agg(F.min("mark").alias("mark"))
    rows = docs.select(F.struct("*").alias("row"), by_id, by_text)
    return rows.join(kept.select("id", "mark"), ["id", "mark"]).dropDuplicates(["id", "mark"]).select("row.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", hex16(F.col("fingerprint")))

"""Compress vectors to short codes: one byte for each of a few parts.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in a codebook for its position. Codebooks start from given vectors and move to the
mean of the parts they stand for, a few rounds long. All numbers are whole, so results do
not depend on the order of rows or on how they are dealt to tasks.

Distances are found along a lexicographic trie of the distinct parts. Parts that start with
the same components share the distances summed up so far; these go down the trie depth
first, and only what differs is added at the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import stored
from sparkrecon.llm.topk import scaled
from sparkrecon.sources.tables import read_table

#: Parts below one inner node of the trie, from which on it is a leaf; rows in one trie.
LEAF_PARTS, TRIE_ROWS = 32, 1 << 16


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each part, the first among equals, and its squared distance.

    ``parts`` are distinct and in lexicographic order, as ``numpy.unique`` returns them.
    """
    index, apart = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    todo = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while todo:
        low, high, depth, so_far = todo.pop()
        while depth < parts.shape[1] and parts[low, depth] == parts[high - 1, depth]:
            so_far = so_far + (entries[:, depth] - parts[low, depth]) ** 2
            depth += 1
        if high - low <= LEAF_PARTS:
            rest = parts[low:high, None, depth:] - entries[None, :, depth:]
            total = so_far + (rest**2).sum(2)
            index[low:high], apart[low:high] = total.argmin(1), total.min(1)
            continue
        component = parts[low:high, depth]
        middle = component[len(component) // 2]
        cut = low + int(np.searchsorted(component, middle) or np.searchsorted(component, middle, "right"))
        todo += [(cut, high, depth, so_far), (low, cut, depth, so_far)]
    return index, apart


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together, so that each trie holds many parts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TRIE_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _parts(table: pa.Table, count: int) -> np.ndarray:
    """The vectors of a table as an array by position, row and component."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), count, -1).swapaxes(0, 1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with each entry moved to the mean of its parts, rounded down."""
    count, size, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the parts.
        totals = np.zeros((count, size, width + 1), np.int64)
        for table in _tables(batches):
            for at, mine in enumerate(_parts(table, count)):
                distinct, weights = np.unique(mine, axis=0, return_counts=True)
                index, _ = nearest(distinct, codebooks[at])
                np.add.at(totals[at], index, np.column_stack([distinct * weights[:, None], weights]))
        place = np.arange(totals.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel())], ["place", "total"])

    # One number for each component of each entry, however many vectors there are.
    found = vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total"))
    totals = np.zeros(count * size * (width + 1), np.int64)
    for place, total in found.collect():
        totals[place] = total
    totals = totals.reshape(count, size, width + 1)
    used = totals[:, :, -1:]
    return np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), codebooks)


def learn_codebooks(vectors: DataFrame, order: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks by position, entry and component, started from the first vectors by ``order``.

    With fewer vectors than ``entries``, codebooks are that much smaller; without any, empty.
    """
    first = [r[0] for r in vectors.orderBy(order, "vector").limit(entries).select("vector").collect()]
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    start = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        start = _improved(vectors, start)
    return start


def compressed(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each row's code: ``row`` (all columns but ``vector``), ``code`` and ``error``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between the
    vector and what its code stands for.
    """
    rows = vectors.select(F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row"), "vector")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            codes, errors = np.empty((len(table), len(codebooks)), np.uint8), np.zeros(len(table), np.int64)
            for at, mine in enumerate(_parts(table, len(codebooks))):
                distinct, inverse = np.unique(mine, axis=0, return_inverse=True)
                index, apart = nearest(distinct, codebooks[at])
                codes[:, at] = index[inverse.ravel()]
                errors += apart[inverse.ravel()]
            out = table.select(["row"]).append_column("code", pa.array([c.tobytes().hex() for c in codes], pa.string()))
            yield from out.append_column("error", pa.array(errors)).to_batches()

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row {row}, code string, error long")


def whole_vectors(rows: DataFrame, column: str, factor: int, parts: int) -> DataFrame:
    """``rows`` with ``vector``: the components of ``column`` times ``factor``, rounded down.

    Rows go whose vector is NULL, is empty, or holds a component that is NULL, NaN or infinite.
    All others must have the same length, a multiple of ``parts``.
    """
    others = [F.col(c) for c in rows.columns if c not in (column, "vector")]
    kept = rows.select(*others, scaled(F.col(column), factor).cast("array<long>").alias("vector")).where("size(vector) > 0")
    table = stored(kept, "whole_vectors")
    lengths = table.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % parts:
        raise ValueError(f"vectors need one length that {parts} divides, not {lengths[0]} to {lengths[1]}")
    return table


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its whole label, and a digest of the codebooks."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    vectors = whole_vectors(table, "embedding", 4096, parts=8)
    codebooks = learn_codebooks(vectors, "vec_id")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(compressed(vectors, codebooks).select("row.*", "code", "error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

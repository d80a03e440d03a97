"""Search for the smallest sets of columns that tell the rows of two tables apart."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.functions.names import column
from sparkrecon.operators.compare import NS, NT, Aligned, side_counts
from sparkrecon.sources.workspace import run_dir

#: Which sides have a row.
SIDES = ("__source", "__target")

#: Relative error of the estimates that rule out hopeless sets of columns.
ERROR = 0.02

#: About how many rows of both sides are compared at a time.
GROUP_ROWS = 1 << 20

#: A hash of a row's values in a set of columns; the last two bits tell which sides have the row.
HASHED = np.dtype([("first", "<u8"), ("second", "<u2")])


def _value_hashes(names: Sequence[str], seed: int) -> list[Column]:
    """A 64-bit hash of each column's value; equal values of two columns have different ones."""
    return [F.xxhash64(F.lit(seed), F.lit(i), column(c).isNull(), column(c)) for i, c in enumerate(names)]


def _estimated_values(rows: DataFrame, names: Sequence[str], sets: Sequence[Sequence[int]]) -> DataFrame:
    """For every set of column numbers, about how many distinct values each side has there."""
    listed = F.from_json(F.lit(json.dumps(sets)), "array<array<int>>")
    value = F.xxhash64(F.transform("members", lambda i: F.get("hashes", i)))
    by_set = rows.select(*SIDES, F.array(*_value_hashes(names, 0)).alias("hashes")).select("*", F.posexplode(listed).alias("set", "members"))
    distinct = [F.approx_count_distinct(F.when(F.col(side), value), ERROR) for side in SIDES]
    return by_set.groupBy("set").agg(*distinct)


def _ambiguous_rows(rows: DataFrame, names: Sequence[str], sets: Sequence[Sequence[int]], total: int) -> DataFrame:
    """For every set of column numbers, the ambiguous rows of each side.

    What tasks exchange is ten bytes for each row and set: 78 bits of a hash of its values there
    and the sides that have the row. They travel in blocks, as a row for each would take more
    than twice the room.
    """
    groups = np.uint64(total // GROUP_ROWS + 1)

    def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides, *hashes = batch.to_numpy("int64").T.view("uint64")
            first, second = np.array(hashes[: len(names)]), np.array(hashes[len(names) :])
            blocks = []
            for number, members in enumerate(map(list, sets)):
                records = np.empty(len(batch), HASHED)
                records["first"] = first[members].sum(0)
                records["second"] = (second[members].sum(0) << np.uint64(2) | sides) & np.uint64(0xFFFF)
                group = records["first"] % groups
                order = np.argsort(group, kind="stable")
                found, starts = np.unique(group[order], return_index=True)
                parts = np.split(records[order], starts[1:])
                blocks += [(number, int(g), part.tobytes()) for g, part in zip(found, parts, strict=False)]
            yield pd.DataFrame(blocks, columns=["set", "group", "block"])

    def count(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        records = np.frombuffer(b"".join(blocks["block"]), HASHED)
        first, second, sides = records["first"], records["second"] >> 2, records["second"] & 3
        order = np.lexsort((second, first))
        first, second, sides = first[order], second[order], sides[order]
        starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        same = [np.add.reduceat((sides & side > 0).astype("int64"), starts) for side in (1, 2)]
        return pd.DataFrame([[key[0], *[int(n[n > 1].sum()) for n in same]]])

    sides = F.col(SIDES[0]).cast("long") + 2 * F.col(SIDES[1]).cast("long")
    hashes = [h.alias(f"h{i}") for i, h in enumerate(_value_hashes(names, 0) + _value_hashes(names, 1))]
    blocks = rows.select(sides.alias("sides"), *hashes).mapInPandas(in_blocks, "set int, group long, block binary")
    counts = blocks.groupBy("set", "group").applyInPandas(count, "set int, source long, target long")
    return counts.groupBy("set").agg(F.sum("source"), F.sum("target"))


def smallest_keys(pair: Aligned, most_ambiguous: float = 0.05) -> DataFrame:
    """Every set of columns that identifies rows on both sides, of the smallest size that has any.

    Exact repeats of a row count once. A row is ambiguous under a set of columns if another row
    of its side has the same values there (NULL equals NULL); a set qualifies if at most the
    share ``most_ambiguous`` of either side is. Returns ``key_columns``, ``column_count``,
    ``source_ambiguous_rows`` and ``target_ambiguous_rows``.

    Sizes are tried from one column up. All sets of a size are first judged by estimated
    distinct values, which needs no shuffle of rows; a set is ruled out only if it misses by
    over six times the estimate's error. The others are counted exactly. A row that both sides
    have is kept and counted as one, with a mark for each side.
    """
    spark, names = pair.source.sparkSession, pair.names
    marked = side_counts(pair).select(*map(column, names), *[(F.col(n) > 0).alias(side) for n, side in zip((NS, NT), SIDES, strict=True)])
    path = f"{run_dir(spark, 'key_search')}/rows"
    marked.write.parquet(path)
    rows = spark.read.schema(marked.schema).parquet(path)
    totals = rows.agg(*[F.count_if(side) for side in SIDES]).first()
    allowed = [most_ambiguous * total for total in totals]
    found = []
    for size in range(1, len(names) + 1):
        sets = list(combinations(range(len(names)), size))
        estimates = _estimated_values(rows, names, sets).collect()
        least = [(total - most) * (1 - 6 * ERROR) for total, most in zip(totals, allowed, strict=True)]
        hopeless = {s for s, *counts in estimates if any(n < few for n, few in zip(counts, least, strict=True))}
        sets = [members for s, members in enumerate(sets) if s not in hopeless]
        if not sets:
            continue
        ambiguous = {s: n for s, *n in _ambiguous_rows(rows, names, sets, sum(totals)).collect()}
        for s, members in enumerate(sets):
            counts = ambiguous.get(s, (0, 0))
            if all(n <= most for n, most in zip(counts, allowed, strict=True)):
                found.append((",".join(names[i] for i in members), size, *counts))
        if found:
            break
    schema = "key_columns string, column_count int, source_ambiguous_rows long, target_ambiguous_rows long"
    return spark.createDataFrame(found, schema)

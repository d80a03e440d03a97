"""Mend a loaded table row by row, so that it holds what it should and keeps what is right."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.functions.names import column
from sparkrecon.operators.compare import materialize, repeat_rows


@dataclass
class Repair:
    """The mended table, and the rows that had to go; both have all columns of the old table."""

    table: DataFrame
    removed: DataFrame


def repair(expected: DataFrame, actual: DataFrame, stamps: Mapping[str, Column]) -> Repair:
    """Make the rows of ``actual`` equal ``expected`` as a bag, changing as few as possible.

    ``stamps`` names the columns of ``actual`` that say how a row was loaded, most telling
    first, and their values for added rows; all others are compared, NULL equal to NULL, and
    ``expected`` has exactly these. If a row value occurs nE times in ``expected`` and nT times
    in ``actual``, the first min(nE, nT) rows by their stamps stay as they are.

    Equal rows with equal stamps are counted, not listed, so a row value that repeats very often
    is as much work as its different stamps.
    """
    values = [c for c in actual.columns if c not in stamps]
    cols = [column(c) for c in values]
    stamp = F.struct(*[column(c) for c in stamps])
    none = F.lit(None).cast(actual.select(stamp.alias("s")).schema["s"].dataType)
    both = expected.select(*cols, none.alias("__stamp"), F.lit(1).alias("__wanted"), F.lit(0).alias("__have")).unionByName(
        actual.select(*cols, stamp.alias("__stamp"), F.lit(0).alias("__wanted"), F.lit(1).alias("__have"))
    )
    counts = both.groupBy(*cols, "__stamp").agg(F.sum("__wanted").alias("__wanted"), F.sum("__have").alias("__have"))
    same = Window.partitionBy(*cols)
    earlier = same.orderBy("__stamp").rowsBetween(Window.unboundedPreceding, -1)
    wanted, have = F.sum("__wanted").over(same), F.sum("__have").over(same)
    left = F.greatest(wanted - F.coalesce(F.sum("__have").over(earlier), F.lit(0)), F.lit(0))
    # What was expected has no stamp of its own: it stands for the rows that are missing.
    missing = F.when(F.isnull("__stamp"), F.greatest(wanted - have, F.lit(0))).otherwise(0)
    decided = materialize(
        counts.select("*", F.least(left, F.col("__have")).alias("__kept"), missing.alias("__missing"))
    )
    old = [F.col("__stamp")[c].alias(c) for c in stamps]
    new = [value.alias(c) for c, value in stamps.items()]
    rows = lambda times, marks: repeat_rows(decided.select(*cols, *marks, times.alias("__times")), F.col("__times"))
    whole = lambda df: df.select(*[column(c) for c in actual.columns])
    return Repair(
        whole(rows(F.col("__kept"), old)).union(whole(rows(F.col("__missing"), new))),
        whole(rows(F.col("__have") - F.col("__kept"), old)),
    )

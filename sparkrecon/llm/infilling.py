"""Fill-in-the-middle: cut texts in three and move the middle part to the end.

A model that learns from such texts can later fill gaps. Cuts fall between units of a text:
code points, or whatever a pattern matches, such as words. Each text gets an indexable skip
list over its units. Every link of a lane carries how many units and how many code points it
spans, so going down the lanes by accumulated widths reaches the unit with a given number,
and its place in the text, in a few steps.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import in_small_batches
from sparkrecon.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A link of one lane spans so many links of the lane below.
STRIDE = 16


class UnitIndex:
    """An indexable skip list over units, given the code points of each."""

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        self.lanes = [(np.ones(len(widths), np.int32), widths.astype(np.int32))]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(width, starts) for width in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """The number of code points before the unit that has ``rank`` units before it."""
        at = points = 0
        for units, widths in reversed(self.lanes):
            at *= STRIDE
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                points += int(widths[at])
                at += 1
        return points


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """The code points of each unit of ``text``.

    ``unit`` is a pattern; characters between two matches belong to the later one, those
    after the last match are a unit of their own. Without a pattern, code points are units.
    """
    if unit is None:
        return np.ones(len(text), np.int32)
    ends = [m.end() for m in re.finditer(unit, text)] + [len(text)]
    widths = np.diff(ends, prepend=0)
    return widths[widths > 0]


def _cuts(unit: str | None):
    @F.pandas_udf("units long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for text, a, b in zip(texts, one, other, strict=True):
            index = UnitIndex(unit_widths(text, unit))
            ranks = sorted((a % (index.size + 1), b % (index.size + 1)))
            found.append((index.size, *map(index.place, ranks)))
        return pd.DataFrame(found, columns=["units", "first", "second"])

    return cuts


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, unit: str | None = None
) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` (``doc_id``, ``text``) for infilling.

    Returns ``row`` (all columns of ``docs``), ``units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Of the rearranged texts, ``suffix_first`` percent have
    form ``spm``: suffix, prefix, middle; the others ``psm``: prefix, suffix, middle. The rest
    is ``plain`` and stays as it is, like texts that are empty or hold a mark themselves;
    both counts are then NULL. Choices depend on ``seed`` and the id only, so reruns agree
    and repeated rows are treated alike. NULL texts count as empty, a NULL id as no digits.
    """
    in_small_batches(docs.sparkSession)
    text = F.col("text")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draw(2) % 100 >= percent)
    cut = (
        docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("digest", digest)
        .withColumn("cut", _cuts(unit)("text", draw(0), draw(1)))
        .withColumn("form", F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    before = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    after = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.char_length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    output = (
        F.when(F.col("form") == "psm", F.concat(before, after, middle))
        .when(F.col("form") == "spm", F.concat(after, before, middle))
        .otherwise(text)
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "row",
        "cut.units",
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the new text and of the way back."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "row.doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

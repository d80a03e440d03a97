"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix. The
documents are laid out in order of size, their expected copies are summed up from the
start of the source, one random offset is added, and a document is taken once for each
whole number that its stretch of the running sum crosses. Sizes rise slowly along that
order, so what a source contributes misses its target by no more than about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.llm.common import numbered, words
from sparkrecon.sources.tables import read_table

#: Expected copies are whole multiples of 1 / UNIT, so running sums are exact.
UNIT = 1 << 20
#: Random offsets that are tried for each source.
DRAWS = 32


def targets_by_weight(
    totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources, by code point with NULL last, take the ``weights`` in turn and share
    ``share`` times the size of everything. No target exceeds ``most`` times its source;
    the excess goes to the others by weight. ``share`` must not exceed ``most``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everyone = Window.partitionBy()
    weighed = totals.withColumn(
        "weight", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    ).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # With a level L, a source gets min(most, L * weight). Sources reach their limit in
    # order of most / weight; L is found where the sum first meets the budget.
    ranked = weighed.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()))
    )
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sums = (
        ranked.withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(onward))
    )
    reaches = F.col("full") + F.col("most") / F.col("weight") * F.col("open") >= F.col("budget") * (1 - 1e-12)
    level = F.min_by((F.col("budget") - F.col("full")) / F.col("open"), F.when(reaches, F.col("place")))
    return sums.withColumn("level", level.over(everyone)).select(
        *totals.columns, F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def mix(
    docs: DataFrame,
    source: Column,
    size: Column,
    tie: Column,
    seed: int = 0,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns ``row`` (the document with all its columns, whatever their names), ``size``,
    ``source_size``, ``target`` and ``copies``. Rows with equal ``source``, ``size`` and
    ``tie`` may change places; otherwise reruns with one ``seed`` agree. NULL is a source
    like any other, a NULL size counts as 0, and a source of size 0 is not taken.

    Rows are ordered by a range partitioning, so a source with a large part of all rows
    is spread over many tasks; only sums, one row per source, meet on the side.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        source.alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        tie.alias("tie"),
    )
    ordered = numbered(rows, ["source", "size", "tie"], "mixing")
    totals = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("index").alias("first"))
    targets = targets_by_weight(totals, weights, share, most)
    step = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    plans = targets.select(
        F.col("source").alias("of"), "source_size", "target", "first", step.cast("long").alias("step")
    )
    joined = ordered.join(plans, F.col("source").eqNullSafe(F.col("of")))

    def copies(offset: Column) -> Column:
        start = (F.col("index") - F.col("first")) * F.col("step") + offset
        return F.shiftright(start + F.col("step"), 20) - F.shiftright(start, 20)

    # One long document can throw a small source off. Of several random offsets, each
    # source uses the one whose mix comes nearest to its target.
    draws = [F.pmod(F.xxhash64("of", F.lit(seed), F.lit(k)), F.lit(UNIT)) for k in range(DRAWS)]
    missed = joined.groupBy("of", "target").agg(*[F.sum(copies(d) * F.col("size")).alias(f"d{k}") for k, d in enumerate(draws)])
    ranked = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"d{k}") - F.col("target")), d.alias("offset")) for k, d in enumerate(draws)])
    )
    offsets = missed.select(F.col("of").alias("drawn_for"), ranked["offset"].alias("offset"))
    return joined.join(offsets, F.col("of").eqNullSafe(F.col("drawn_for"))).select(
        "row", "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, measured in words."""
    taken = mix(docs, docs["source"], F.size(words(docs["text"])), docs["doc_id"], seed)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's target."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).alias("size")
    )
    taken = mix(docs, docs["source"], docs["size"], docs["doc_id"])
    return taken.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

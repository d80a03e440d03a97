"""Find out what happened to landed contacts that were loaded wrongly.

A plain comparison shows a changed row twice, as missing and as surplus. Here the two are
brought together, so that every difference can be named by its cause.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.functions.names import column
from sparkrecon.functions.values import digits_only, pack_texts, trim_spaces, unpack_texts
from sparkrecon.operators.compare import align, repeat_rows, row_diff
from sparkrecon.operators.pairing import best_first, candidate_links
from sparkrecon.plans.contact_checks import KEY, compared_pair
from sparkrecon.plans.layers import CONTACT_COLUMNS
from sparkrecon.sources.workspace import replace_table, run_dir

#: Columns of which one set must agree, and how many of all columns must be equal, in a pair.
PAIRING_RULES = ((KEY,), ("email", "birthmonth"), ("phone", "surname"))
LEAST_EQUAL = 10


@dataclass
class Differences:
    """``pairs``: ``source_identifier``, ``target_identifier``, ``equal_columns``, ``changes``
    (name, source and target value of each changed column) and ``occurrences``.
    ``unpaired``: the contact columns, ``side`` and ``occurrences``."""

    pairs: DataFrame
    unpaired: DataFrame


def load_differences(source: DataFrame, target: DataFrame, folder: str) -> Differences:
    """Pair the differing rows of feed and loaded layer; ``folder`` is new and takes the rows."""
    spark = source.sparkSession
    pair = align(source, target, CONTACT_COLUMNS)
    packed = [df.select(pack_texts([column(c) for c in CONTACT_COLUMNS]).alias("texts")) for df in (pair.source, pair.target)]
    differing = row_diff(*packed).details
    texts = unpack_texts(F.col("texts"), len(CONTACT_COLUMNS))
    # Row numbers follow the order of the values, so comparing numbers settles ties.
    numbered = differing.orderBy("texts").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("surplus").alias("left"),
        "side",
        *[text.alias(c) for text, c in zip(texts, CONTACT_COLUMNS, strict=True)],
    )
    numbered.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(numbered.schema).parquet(f"{folder}/rows")
    s, t = (rows.where(F.col("side") == side).drop("side") for side in ("source", "target"))
    found = candidate_links(s, t, CONTACT_COLUMNS, PAIRING_RULES, LEAST_EQUAL, keep=[KEY])
    found.write.parquet(f"{folder}/links")
    links = spark.read.schema(found.schema).parquet(f"{folder}/links")
    formed = best_first(links)
    pairs = links.drop("equal").join(formed, ["s", "t"]).select(
        f"source_{KEY}", f"target_{KEY}", F.col("equal").alias("equal_columns"), "changes", F.col("pairs").alias("occurrences")
    )
    used = formed.select(F.explode(F.array("s", "t")).alias("row"), "pairs").groupBy("row").agg(F.sum("pairs").alias("used"))
    left = F.col("left") - F.coalesce("used", F.lit(0))
    unpaired = rows.join(used, "row", "left").select(*map(column, CONTACT_COLUMNS), "side", left.alias("occurrences"))
    return Differences(pairs, unpaired.where("occurrences > 0"))


def pair_changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wrongly loaded contact beside the row it became, even if its identifier changed too.

    Rows without a partner are in the table ``unpaired_records``.
    """
    folder = run_dir(spark, "pair_changed_records")
    found = load_differences(*compared_pair(spark, data_dir), folder)
    replace_table(found.unpaired, folder, "unpaired_records")
    return repeat_rows(found.pairs, F.col("occurrences")).select(
        "source_identifier",
        "target_identifier",
        "equal_columns",
        F.col("changes.name").alias("changed_columns"),
        F.col("changes.source").alias("source_values"),
        F.col("changes.target").alias("target_values"),
    )


def cause_of_change(source: Column, target: Column) -> Column:
    """What turned the ``source`` text into the ``target`` text; the first cause that applies."""
    s, t = trim_spaces(source), trim_spaces(target)
    number = lambda text: F.regexp_replace(text, "^0+", "")
    digits = digits_only(s, 1, "") & digits_only(t, 1, "")
    return (
        F.when(target.isNull(), "nulled")
        .when(source.isNull(), "filled")
        .when(s == target, "trimmed")
        .when(digits & (number(s) == number(t)), "number")
        .when(F.upper(source) == F.upper(target), "case")
        .when(source.startswith(target), "cut")
        .otherwise("other")
    )


def explain_load_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cause made feed and loaded layer differ, by column.

    The differing cells and the rows without a partner, each with its cause, are in the table
    ``explained_differences``.
    """
    folder = run_dir(spark, "explain_load_differences")
    found = load_differences(*compared_pair(spark, data_dir), folder)
    cells = found.pairs.select("source_identifier", "target_identifier", "occurrences", F.inline("changes")).select(
        "source_identifier",
        "target_identifier",
        F.col("name").alias("column_name"),
        F.col("source").alias("source_value"),
        F.col("target").alias("target_value"),
        cause_of_change(F.col("source"), F.col("target")).alias("cause"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )
    landed, none = F.col("side") == "source", F.lit(None).cast("string")
    rows = found.unpaired.select(
        F.when(landed, column(KEY)).alias("source_identifier"),
        F.when(~landed, column(KEY)).alias("target_identifier"),
        none.alias("column_name"),
        none.alias("source_value"),
        none.alias("target_value"),
        F.when(~landed, "row surplus").when(column(KEY).isNull(), "no identifier").otherwise("row missing").alias("cause"),
        "occurrences",
    )
    explained = replace_table(cells.unionByName(rows), folder, "explained_differences")
    return explained.groupBy("column_name", "cause").agg(F.sum("occurrences").alias("occurrences"))

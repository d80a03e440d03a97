"""Checks of landed contact files before anything is loaded from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.functions.names import by_lower_name, column
from sparkrecon.functions.values import is_missing, trim_spaces
from sparkrecon.plans.contact_checks import DECLARED, feed
from sparkrecon.plans.feed_quality import file_date
from sparkrecon.plans.layers import CONTACT_COLUMNS
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import replace_table, run_dir

#: File dates that say what is usual.
USUAL_DATES = 28

#: Least and greatest number of each declared number type.
NUMBER_RANGES = {
    "integer": (-(2**31), 2**31 - 1),
    "long": (-(2**63), 2**63 - 1),
    "decimal(10,0)": (-(10**10) + 1, 10**10 - 1),
}


def unusual_files(landed: DataFrame, dates: int = USUAL_DATES) -> DataFrame:
    """Per file date: its rows and each column's share of missing values, against earlier dates.

    Returns ``file_date``, ``measure``, ``value``, ``lowest`` and ``highest`` of the ``dates``
    preceding file dates, and ``status``: FAIL below half the lowest or above twice the highest
    value. The last three are NULL where fewer dates precede. Later files change nothing.
    """
    missing = [F.count_if(is_missing(column(c), landed.schema[c].dataType)).alias(c) for c in CONTACT_COLUMNS]
    files = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), *missing)
    names = ("rows", *CONTACT_COLUMNS)
    days = files.groupBy(file_date(F.col("source_file")).alias("file_date")).agg(*[F.sum(c).alias(c) for c in names])
    share = lambda c: F.col(c).cast("double") / (F.lit(1) if c == "rows" else F.col("rows"))
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), share(c).alias("value")) for c in names])
    before = Window.partitionBy("measure").orderBy("file_date").rowsBetween(-dates, -1)
    known = F.count("value").over(before) == dates
    value, lowest, highest = map(F.col, ("value", "lowest", "highest"))
    return (
        days.where("file_date IS NOT NULL")
        .select("file_date", F.inline(measures))
        .withColumns({"lowest": F.when(known, F.min(value).over(before)), "highest": F.when(known, F.max(value).over(before))})
        .withColumn("status", F.when((value < lowest / 2) | (value > highest * 2), "FAIL").when(lowest.isNotNull(), "PASS"))
    )


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily contact files whose size or missing values break with the four weeks before."""
    return unusual_files(feed(spark, data_dir))


def typing_problem(text: Column, declared_type: str) -> Column:
    """``rejected`` or ``altered``, if a number type can't take ``text`` or changes it; else NULL."""
    low, high = NUMBER_RANGES[declared_type]
    digits = trim_spaces(text)
    number = F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("decimal(38,0)"))
    fits = F.coalesce(number.between(F.lit(low).cast("decimal(38,0)"), F.lit(high).cast("decimal(38,0)")), F.lit(False))
    return F.when(text.isNotNull() & ~fits, "rejected").when(number.cast("string") != text, "altered")


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared contact column: landed values that its type would reject or alter.

    The offending values are in the table ``values_unfit_for_type``. A declared type that is
    neither text nor a number of ``NUMBER_RANGES`` fails without counts.
    """
    landed = feed(spark, data_dir)
    names = by_lower_name(landed)
    declared = read_table(spark, data_dir, DECLARED).select(
        "schema_name", "position", F.lower("column_name").alias("column_name"), F.col("data_type").alias("declared_type")
    )
    declared = declared.where(F.col("column_name").isin(*CONTACT_COLUMNS))
    # At most one pair for each contact column and number type.
    numbers = declared.where(F.col("declared_type").isin(*NUMBER_RANGES)).select("column_name", "declared_type").distinct().collect()
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t).alias("declared_type"),
            column(names[c]).alias("value"),
            typing_problem(column(names[c]), t).alias("problem"),
        )
        for c, t in numbers
    ]
    none = F.array().cast("array<struct<column_name:string,declared_type:string,value:string,problem:string>>")
    offending = landed.select(F.inline(F.array(*cells) if cells else none)).where("problem IS NOT NULL")
    offending = offending.groupBy("column_name", "declared_type", "value", "problem").agg(F.count(F.lit(1)).alias("occurrences"))
    offending = replace_table(offending, run_dir(spark, "declared_types"), "values_unfit_for_type")

    counts = landed.agg(*[F.count(column(names[c])).alias(c) for c in CONTACT_COLUMNS])
    counts = counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value_count")) for c in CONTACT_COLUMNS])))
    of = lambda problem: F.sum(F.when(F.col("problem") == problem, F.col("occurrences")).otherwise(0)).alias(f"{problem}_count")
    problems = offending.groupBy("column_name", "declared_type").agg(of("rejected"), of("altered"))
    known = F.col("declared_type").isin("string", *NUMBER_RANGES)
    found = [F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("rejected_count", "altered_count")]
    return (
        declared.join(counts, "column_name")
        .join(problems, ["column_name", "declared_type"], "left")
        .select("schema_name", "position", "column_name", "declared_type", "value_count", *found)
        .withColumn("status", F.when(F.col("rejected_count") + F.col("altered_count") == 0, "PASS").otherwise("FAIL"))
    )

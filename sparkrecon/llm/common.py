"""Small pieces that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.sources.workspace import run_dir

#: The ASCII characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read again.

    Cuts the lineage: what follows reads files that every executor can reach, so a lost
    executor costs only its running tasks.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text``: maximal runs without ASCII white space (NULL: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def numbered(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """Add ``index``: the place of each row, from 0, in the order of the given columns.

    A range partitioning sorts the rows over all tasks, so no single task orders the
    whole table; one row count per task, summed up on the side, joins the pieces.
    """
    ordered = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()),
        job,
    ).withColumn("_task", F.shiftright("_at", 33))
    runs = ordered.groupBy("_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    return (
        ordered.join(runs.select("_task", shift.alias("_shift")), "_task")
        .withColumn("index", F.col("_at") + F.col("_shift"))
        .drop("_task", "_at", "_shift")
    )


def in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few hundred at a time, and fewer where they are long.

    Tables are often in order of size; rows alone would let the longest texts meet in one batch,
    of which the JVM and the worker hold several copies.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")

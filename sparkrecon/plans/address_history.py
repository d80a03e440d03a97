"""Where each contact lived, and from when to when, from all files ever sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.plans.contact_checks import feed
from sparkrecon.plans.feed_quality import file_date
from sparkrecon.plans.incremental import contact_key
from sparkrecon.sources.workspace import replace_table, run_dir

ADDRESS = ("primary_street_number", "primary_street_name", "city", "state", "zipcode")


def address_periods(landed: DataFrame) -> DataFrame:
    """One row per contact and period at one address.

    Of the rows that one day's files hold for a contact, the latest landed counts. Days with
    the same address in a row are one period; it ends when the next begins.
    ``previous_confirmed`` tells whether the previous address that a contact states on moving
    is the one on record. Rows without a usable identifier are left out.
    """
    now = F.struct(*ADDRESS).alias("now")
    before = F.struct(*[F.col(f"{c}_prev").alias(c) for c in ADDRESS]).alias("before")
    # Reduced to one row per contact and day before any sorting, so repeats cost little.
    days = (
        landed.select(contact_key(landed).alias("contact_id"), file_date(F.col("source_file")).alias("day"), "landed_at", now, before)
        .where("contact_id IS NOT NULL")
        .groupBy("contact_id", "day")
        .agg(F.max(F.struct("landed_at", "now", "before")).alias("row"))
        .select("contact_id", "day", "row.now", "row.before")
    )
    in_order = Window.partitionBy("contact_id").orderBy(F.col("day").asc_nulls_first())
    moves = days.withColumn("last", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("last")))
    return moves.select(
        "contact_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(in_order).alias("valid_to"),
        "now.*",
        F.when(F.lead(F.lit(1)).over(in_order).isNull(), "Y").otherwise("N").alias("current_ind"),
        F.when(F.col("last").isNotNull(), F.col("before").eqNullSafe(F.col("last"))).alias("previous_confirmed"),
    )


def build_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address history of all contacts in the landed files; its table is replaced."""
    return replace_table(address_periods(feed(spark, data_dir)), run_dir(spark, "address_history"), "address_history")

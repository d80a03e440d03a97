"""Incremental loads: landing-day batches appended to the raw layer exactly once, and
an upsert of landed rows into a current-contact table.

Exactly-once batches: each landing day is written as its own partition of the raw
table with dynamic partition overwrite, and only then recorded in a ledger table. A
run that stops between the two steps leaves the day unrecorded; the next run loads
that day again and the overwrite replaces the partition instead of duplicating it. The
ledger holds one entry a day with its number of landed rows; a day whose number has
changed since, because rows came late, is loaded again whole.

The upsert keeps, per key, the greatest (landed_at, source_file, contact values)
struct. ``max`` is associative, commutative and idempotent, so merging batches in any
order, any number of times, gives the same table as one load of everything; and as
an aggregate it is combined map-side, so a key holding a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import column, resolve
from sparkrecon.functions.values import digits_only, trim_spaces
from sparkrecon.operators.reshape import audit_columns
from sparkrecon.plans.contact_checks import feed
from sparkrecon.plans.layers import CONTACT_COLUMNS, contact_columns, has_identifier
from sparkrecon.sources.workspace import dataset_key, lasting_dir, replace_table, run_dir

#: Landing days of a backlog that one job writes; a stopped job repeats no more than these.
BACKLOG_DAYS = 31

LEDGER_SCHEMA = "landing_date date, rows_landed bigint, rows_loaded bigint, batch_date string"


def landing_date(df: DataFrame, time_col: str = "landed_at") -> F.Column:
    return F.to_date(column(resolve(df, time_col)))


def batch_stats(feed_df: DataFrame) -> DataFrame:
    """Per landing date: rows landed and rows kept by the raw-layer identifier rule."""
    return feed_df.groupBy(landing_date(feed_df).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(has_identifier(feed_df)).alias("rows_loaded"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Days already loaded; an empty ledger when none was recorded yet."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        return ledger.select("landing_date", "rows_landed", "rows_loaded", "batch_date")
    except Exception as err:  # the ledger folder does not exist before the first run
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def load_landing_days(
    spark: SparkSession,
    feed_df: DataFrame,
    raw_path: str,
    ledger_path: str,
    load_time: str | None = None,
    user: str | None = None,
    days_per_write: int | None = None,
) -> list:
    """Load every landing day that is new or has other rows than recorded; returns these days.

    ``days_per_write`` groups days into writes
    (1 loads strictly one day at a time; None writes all pending days in one job, each
    still its own partition and ledger entry). Only the partitions of the days being
    loaded are replaced (a day left half-written by a stopped run); other days are
    untouched.
    """
    done = {r["landing_date"]: r["rows_landed"] for r in read_ledger(spark, ledger_path).collect()}
    landed = batch_stats(feed_df).where("landing_date is not null").collect()
    days = sorted(r["landing_date"] for r in landed if done.get(r["landing_date"]) != r["rows_landed"])
    step = days_per_write or max(len(days), 1)
    for i in range(0, len(days), step):
        _load_days(feed_df, days[i : i + step], raw_path, ledger_path, load_time, user)
    return days


def _load_days(feed_df: DataFrame, days: list, raw_path: str, ledger_path: str, load_time, user) -> None:
    landed = column(resolve(feed_df, "landed_at"))
    span = (landed >= F.lit(days[0])) & (landed < F.lit(days[-1] + dt.timedelta(days=1)))  # reaches the file scan
    batch = feed_df.where(span & landing_date(feed_df).isin(days))
    kept = batch.where(has_identifier(batch)).select(
        *[column(c) for c in contact_columns(batch)], landing_date(batch).alias("landing_date")
    )
    batch_date = F.concat(F.date_format("landing_date", "yyyyMMdd"), F.lit("020000"))
    stamped = audit_columns(kept, "", load_time, user).withColumn("batch_date", batch_date)
    (
        stamped.write.partitionBy("landing_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(raw_path)
    )
    (
        batch_stats(batch)
        .withColumn("batch_date", batch_date)
        .repartition(1)
        .write.partitionBy("landing_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(ledger_path)
    )


def read_raw_batches(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by the incremental loader (landing_date as a date)."""
    return spark.read.option("basePath", raw_path).parquet(raw_path).withColumn(
        "landing_date", F.col("landing_date").cast("date")
    )


def load_feed_files_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every new landing day of the feed as a batch of its own; one row per loaded day.

    A night brings one day; a backlog is written a month at a time, earliest days first.
    The raw layer and the ledger of a dataset folder stay where they are, so the next run goes
    on where this one stops. Days that are in the ledger with as many rows are not loaded again.
    """
    from sparkrecon.plans.contact_load import NIGHTLY

    base, landed = lasting_dir(spark, "incremental_raw", data_dir), feed(spark, data_dir)
    load_landing_days(
        spark, landed, f"{base}/raw", f"{base}/ledger", NIGHTLY.load_time, NIGHTLY.user, days_per_write=BACKLOG_DAYS
    )
    days = landed.select(landing_date(landed).alias("landing_date")).distinct()
    return read_ledger(spark, f"{base}/ledger").join(days, "landing_date").select("landing_date", "rows_landed", "rows_loaded")


# --------------------------------------------------------------------------------
# Current-contact table

WINNER = "__winner"


def contact_key(df: DataFrame) -> F.Column:
    """bigint of the identifier trimmed of spaces when it is 1-10 ASCII digits."""
    t = trim_spaces(column(resolve(df, "identifier")))
    return F.when(digits_only(t, 1, 10), t.try_cast(T.LongType()))


def keyed_versions(df: DataFrame) -> DataFrame:
    """Landed rows with a usable key, as (contact_id, ordered version struct)."""
    names = contact_columns(df)
    version = F.struct(
        column(resolve(df, "landed_at")).alias("landed_at"),
        column(resolve(df, "source_file")).alias("source_file"),
        *[column(c).alias(c.lower()) for c in names],
    )
    keyed = df.select(contact_key(df).alias("contact_id"), version.alias(WINNER))
    return keyed.where(F.col("contact_id").isNotNull())


def merge_into_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed rows into the current table (latest version per key).

    ``current`` is a table produced by this function (or None for an empty table).
    Ties on landed_at go to the greater source_file, then to the greater contact
    values compared as text in column order with NULL lowest.
    """
    incoming = keyed_versions(batch)
    if current is not None:
        stored = current.select(
            "contact_id",
            F.struct("landed_at", "source_file", *[F.col(c) for c in CONTACT_COLUMNS]).alias(WINNER),
        )
        incoming = stored.unionByName(incoming)
    latest = incoming.groupBy("contact_id").agg(F.max(WINNER).alias(WINNER))
    return latest.select(
        "contact_id",
        *[F.col(f"{WINNER}.{c}").alias(c) for c in CONTACT_COLUMNS],
        F.col(f"{WINNER}.landed_at").alias("landed_at"),
        F.col(f"{WINNER}.source_file").alias("source_file"),
    )


def merge_into_table(batch: DataFrame, table: str) -> DataFrame:
    """Merge landed rows into the stored current-contact ``table``, made if it is missing."""
    spark = batch.sparkSession
    current = spark.table(table) if spark.catalog.tableExists(table) else None
    return replace_table(merge_into_current(current, batch), run_dir(spark, "current_contacts"), table)


def merge_feed_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed rows into the current-contact table of this dataset folder and return it.

    What earlier runs merged stays, also when the feed no longer holds it.
    """
    return merge_into_table(feed(spark, data_dir), f"current_contacts_{dataset_key(data_dir)}").drop("source_file")

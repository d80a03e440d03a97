"""Structured Streaming versions of the contact load and its running checks.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off. Results reach tables in one of two exactly-once ways:

* append-only results use Spark's file sink, whose commit log ignores a replayed
  micro-batch;
* ``foreachBatch`` writers put each micro-batch into its own ``epoch=<id>`` partition
  (or rewrite the whole result in complete mode), so a replayed micro-batch replaces
  its own output instead of adding to it.

No watermark drops rows: per-file aggregates keep one state row per file, which grows
with the number of files, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrecon.functions.names import column
from sparkrecon.plans.feed_quality import birthmonth_fails, file_date, identifier_fails
from sparkrecon.plans.layers import CONTACT_COLUMNS, FEED_COLUMNS, has_identifier
from sparkrecon.plans.nested import flatten_documents

FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in CONTACT_COLUMNS]
)

PROFILE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_landing_stream(
    spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing under ``path`` (any folder depth), as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_raw_layer_load(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    user: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append kept landed rows to the raw table as they arrive.

    Rows with a NULL or blank identifier are dropped. batch_date and the audit times
    are those of the micro-batch that loaded the row.
    """
    kept = stream.where(has_identifier(stream)).select(*[column(c) for c in CONTACT_COLUMNS])
    now = F.localtimestamp()
    stamped = kept.select(
        "*",
        F.date_format(now, "yyyyMMddHHmmss").alias("batch_date"),
        now.alias("create_date"),
        now.alias("update_date"),
        F.lit(user).cast("string").alias("create_user"),
        F.lit(user).cast("string").alias("update_user"),
    )
    writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table_path)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def _rewrite_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def file_quality_counts(stream: DataFrame) -> DataFrame:
    """Running per-file row counts and rule failures (no row is too late to count)."""
    return stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(identifier_fails(F.col("identifier"))).alias("identifier_failures"),
        F.count_if(birthmonth_fails(F.col("birthmonth"))).alias("birthmonth_failures"),
    )


def file_late_counts(stream: DataFrame) -> DataFrame:
    """Running per-file late-arrival counts by event time (landed_at)."""
    late = F.to_date("landed_at") > file_date(F.col("source_file"))
    return stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_count"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def start_complete_table(
    aggregate: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep ``table_path`` equal to the aggregate's full current result."""
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_table(table_path))
    )
    return _trigger(writer, available_now, interval).start()


def read_late_counts(spark: SparkSession, table_path: str) -> DataFrame:
    fd = file_date(F.col("source_file"))
    return spark.read.parquet(table_path).select(
        "source_file",
        fd.alias("file_date"),
        "rows",
        F.when(fd.isNotNull(), F.col("late_count")).alias("late_rows"),
        "first_landed",
        "last_landed",
    )


def _epoch_writer(paths: dict[str, callable]):
    """foreachBatch writer: each output goes to its own epoch partition (replay-safe)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for path, build in paths.items():
                (
                    build(batch)
                    .withColumn("epoch", F.lit(epoch_id).cast("bigint"))
                    .write.partitionBy("epoch")
                    .mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .parquet(path)
                )
        finally:
            batch.unpersist()

    return write


def start_duplicate_key_tracking(
    stream: DataFrame, log_path: str, checkpoint: str, key: str = "identifier", available_now: bool = True
) -> StreamingQuery:
    """Log, per micro-batch, the running count of every key updated in it."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer({log_path: lambda b: b}))
    )
    return _trigger(writer, available_now, None).start()


def read_duplicate_keys(spark: SparkSession, log_path: str, key: str = "identifier") -> DataFrame:
    """Keys seen more than once: counts only grow, so the latest count is the maximum."""
    log = spark.read.parquet(log_path)
    return log.groupBy(key).agg(F.max("occurrences").alias("occurrences")).where(F.col("occurrences") > 1)


def start_document_flattening(
    stream: DataFrame, rows_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse and flatten JSON documents per micro-batch; invalid ones to a reject table."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _epoch_writer(
            {
                rows_path: lambda b: flatten_documents(b).valid,
                rejects_path: lambda b: flatten_documents(b).rejected,
            }
        )
    )
    return _trigger(writer, available_now, None).start()


def read_epoch_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("epoch")


__all__ = [
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "PROFILE_DOC_SCHEMA",
    "file_late_counts",
    "file_quality_counts",
    "read_duplicate_keys",
    "read_epoch_table",
    "read_landing_stream",
    "read_late_counts",
    "start_complete_table",
    "start_document_flattening",
    "start_duplicate_key_tracking",
    "start_raw_layer_load",
]

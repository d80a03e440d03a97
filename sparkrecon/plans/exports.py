"""File round trips: write a table in a format, read it back, confirm nothing changed.

Each job writes under a fresh run folder of the shared folder. Equality is checked as
a bag (NULL equal to NULL), so a format that drops NULLs, trims blanks, rounds decimals
or truncates timestamps shows up as a difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import column
from sparkrecon.operators import compare
from sparkrecon.plans.contact_checks import DECLARED, LOADED_SCHEMA_NAME, feed, loaded
from sparkrecon.plans.contact_load import bronze
from sparkrecon.plans.nested import households
from sparkrecon.sources.files import read_csv, read_files, read_json_lines, write_csv, write_files, write_json_lines
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import run_dir

EXPORT_FORMATS = ("csv", "json", "parquet", "orc", "avro")


def feed_declared_schema() -> T.StructType:
    """Declared schema of landed feed files: two landing columns and 18 text columns."""
    from sparkrecon.plans.layers import CONTACT_COLUMNS

    fields = [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
    fields += [T.StructField(c, T.StringType()) for c in CONTACT_COLUMNS]
    return T.StructType(fields)


def scan_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows written as CSV with a header and read back with the declared schema."""
    path = f"{run_dir(spark, 'feed_csv')}/feed"
    write_csv(feed(spark, data_dir), path)
    return read_csv(spark, path, schema=feed_declared_schema())


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded layer written as JSON lines and read back with its declared schema."""
    path = f"{run_dir(spark, 'loaded_json')}/loaded"
    write_json_lines(loaded(spark, data_dir), path)
    schema = compare.as_struct_type(read_table(spark, data_dir, DECLARED), LOADED_SCHEMA_NAME)
    return read_json_lines(spark, path, schema)


def scan_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded layer written as ORC and read back."""
    path = f"{run_dir(spark, 'loaded_orc')}/loaded"
    write_files(loaded(spark, data_dir), "orc", path)
    return read_files(spark, "orc", path)


def scan_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household records written as Avro and read back, nesting intact."""
    path = f"{run_dir(spark, 'households_avro')}/households"
    df = households(spark, data_dir)
    write_files(df, "avro", path)
    return read_files(spark, "avro", path, schema=df.schema)


def bag_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a``, rows of ``b`` and their two-sided bag difference."""
    al = compare.Aligned(a, b.select(*a.columns), list(a.columns))
    counts = compare.side_counts(al)
    return counts.agg(
        F.coalesce(F.sum(compare.NS), F.lit(0)).alias("rows_written"),
        F.coalesce(F.sum(compare.NT), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.abs(F.col(compare.NS) - F.col(compare.NT))), F.lit(0)).alias("difference"),
    )


def bag_checksum(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, and two sums of 64-bit row hashes that don't depend on row order.

    Tables with the same columns and the same checksum hold the same rows equally often, NULL
    equal to NULL: a difference would have to cancel out in 128 bits.
    """
    values = [v for c in df.columns for v in (column(c).isNull(), column(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    sums = [F.coalesce(F.sum(h), F.lit(0).cast("decimal(30,0)")).alias(f"sum_{i}") for i, h in enumerate(hashes, 1)]
    return df.agg(F.count("*").alias("row_count"), *sums)


def export_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze layer in five formats; confirm each reads back identical.

    The bronze layer is written once as Parquet first, and every export is made from
    that table, so the comparison sees exactly the rows that were exported. The five
    writes are independent jobs and are submitted together. The original and all five
    read-backs are then reduced to their row counts and checksums in one pass, so no row
    is sent from task to task.
    """
    from concurrent.futures import ThreadPoolExecutor

    base = run_dir(spark, "bronze_exports")
    bronze_path = f"{base}/bronze"
    bronze(spark, data_dir).write.mode("overwrite").parquet(bronze_path)
    table = spark.read.parquet(bronze_path)
    with ThreadPoolExecutor(max_workers=len(EXPORT_FORMATS)) as pool:
        list(pool.map(lambda fmt: write_files(table, fmt, f"{base}/{fmt}"), EXPORT_FORMATS))
    written = bag_checksum(table).select(F.struct("*").alias("written"))
    copies = []
    for fmt in EXPORT_FORMATS:
        back = read_files(spark, fmt, f"{base}/{fmt}", schema=table.schema, multiline_json=False)
        copies.append(bag_checksum(back.select(*table.columns)).select(F.lit(fmt).alias("format"), F.struct("*").alias("read")))
    return (
        reduce(DataFrame.unionByName, copies)
        .crossJoin(F.broadcast(written))
        .select(
            "format",
            F.col("written.row_count").alias("rows_written"),
            F.col("read.row_count").alias("rows_read"),
            (F.col("written") == F.col("read")).alias("equal"),
        )
    )

"""Jobs of the layered contact load and of its reconciliations.

Each job takes a SparkSession and a dataset folder holding ``contact_feed`` (and, for
some, ``contact_loaded`` or ``household_records``). Jobs that must leave a table
behind write it under a fresh run folder in the cluster's shared folder and return
the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.functions.names import drop_columns
from sparkrecon.operators.reshape import AUDIT_COLUMNS, audit_columns, require_keys
from sparkrecon.operators.results import Labels
from sparkrecon.plans import layers
from sparkrecon.plans.contact_checks import compared_pair, feed, loaded
from sparkrecon.plans.reconcile import CheckSettings, reconcile, result_columns
from sparkrecon.sources.sinks import (
    publish_results,
    read_results_csv,
    read_results_table,
    write_results_csv,
)
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import replace_table, run_dir

# Parameters of the nightly load.
NIGHTLY = layers.LoadParams(batch_id="20260701020000", load_time="2026-07-01 02:00:00", user="etl_nightly")
NEXT_NIGHT_BATCH = "20260702020000"

# Columns dropped by the exclusion example: the load-time audit stamps, listed loosely.
EXCLUDED_AUDIT_TEXT = "batch_date, Create_Date,update_date , no_such_column"

PAIR_CHECKS = (
    "count_check",
    "records_present_only_in_source",
    "records_present_only_in_target",
    "data_compare",
    "schema_check",
)
FEED_TO_RAW_CHECKS = PAIR_CHECKS + ("duplicate", "uniqueness_check")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.raw_layer(feed(spark, data_dir), NIGHTLY)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.bronze_layer(raw(spark, data_dir), NIGHTLY)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_layer(bronze(spark, data_dir), NIGHTLY)


def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with an identifier, stamped with the nightly batch; table replaced."""
    return replace_table(raw(spark, data_dir), run_dir(spark, "raw_layer"), "raw_layer")


def build_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized bronze layer of the nightly load; table replaced."""
    return replace_table(bronze(spark, data_dir), run_dir(spark, "bronze_layer"), "bronze_layer")


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current- and previous-address rows of every bronze contact, repeats removed."""
    return replace_table(silver(spark, data_dir), run_dir(spark, "silver_layer"), "silver_layer")


def load_contact_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw, bronze and silver (each replacing its table) and count each layer."""
    base = run_dir(spark, "contact_layers")
    # Each layer is built from the stored one before it.
    raw_df = replace_table(raw(spark, data_dir), base, "raw_layer")
    bronze_df = replace_table(layers.bronze_layer(raw_df, NIGHTLY), base, "bronze_layer")
    silver_df = replace_table(layers.silver_layer(bronze_df, NIGHTLY), base, "silver_layer")
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name, df in (("raw", raw_df), ("bronze", bronze_df), ("silver", silver_df))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def standardize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rules applied to every landed row; landing columns carried at the end."""
    df = feed(spark, data_dir)
    return layers.standardize(df.select(*layers.CONTACT_COLUMNS, *layers.FEED_COLUMNS))


def require_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose identifier is not NULL (blank identifiers are kept)."""
    return require_keys(feed(spark, data_dir), "identifier")


def audit_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household records stamped with the nightly batch's audit columns."""
    records = read_table(spark, data_dir, "household_records")
    return audit_columns(records, NIGHTLY.batch_id, NIGHTLY.load_time, NIGHTLY.user)


def exclude_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded layer without its batch and load-time stamps (names matched loosely)."""
    return drop_columns(loaded(spark, data_dir), EXCLUDED_AUDIT_TEXT)


def sql_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bronze rows from landed contacts, by the shipped SQL text."""
    return layers.sql_transform(spark, layers.expected_bronze_sql(), contacts=feed(spark, data_dir))


def stack_versions_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and previous address row per landed contact, distinct rows once."""
    return layers.stack_contact_versions(feed(spark, data_dir), distinct=True)


def stack_versions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and previous address row per loaded contact, all rows, audit kept."""
    df = loaded(spark, data_dir)
    audit = [c.upper() for c in AUDIT_COLUMNS]
    return layers.stack_contact_versions(df, distinct=False, carry=audit, indicator="CURRENT_IND")


def feed_to_raw_results(spark: SparkSession, data_dir: str, batch_id: str = NIGHTLY.batch_id) -> DataFrame:
    """Result records of the nightly feed-versus-raw reconciliation (lazy)."""
    source, target = compared_pair(spark, data_dir)
    labels = Labels("contact_feed", "contact_loaded", "parquet", "parquet", batch_id)
    settings = CheckSettings(keys=["identifier"], unique_columns=["IDENTIFIER", "EMAIL"])
    return result_columns(reconcile(source, target, FEED_TO_RAW_CHECKS, settings, labels))


def reconcile_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and raw layer; results go to a results table and a CSV folder."""
    base = run_dir(spark, "feed_to_raw")
    results = feed_to_raw_results(spark, data_dir)
    publish_results(results, f"{base}/results", NIGHTLY.batch_id, mode="replace_batch")
    published = read_results_table(spark, f"{base}/results")
    write_results_csv(published, f"{base}/results_csv")
    return published


def raw_to_bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bronze (independent SQL rules over raw) against the loaded bronze."""
    raw_df = raw(spark, data_dir)
    expected = layers.sql_transform(spark, layers.expected_bronze_sql(), contacts=layers.without_audit(raw_df))
    actual = layers.without_audit(layers.bronze_layer(raw_df, NIGHTLY))
    labels = Labels("raw_expected_bronze", "bronze", "table", "table", NIGHTLY.batch_id)
    return result_columns(reconcile(expected, actual, PAIR_CHECKS, CheckSettings(keys=["identifier"]), labels))


def reconcile_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_to_bronze_results(spark, data_dir)


def bronze_to_silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected silver (every stacked row kept) against the loaded (distinct) silver."""
    bronze_df = bronze(spark, data_dir)
    expected = layers.stack_contact_versions(layers.without_audit(bronze_df), distinct=False)
    actual = layers.without_audit(layers.silver_layer(bronze_df, NIGHTLY))
    labels = Labels("bronze_expected_silver", "silver", "table", "table", NIGHTLY.batch_id)
    return result_columns(reconcile(expected, actual, PAIR_CHECKS, CheckSettings(keys=["identifier"]), labels))


def reconcile_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_to_silver_results(spark, data_dir)


def sink_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-to-raw result records written as CSV with a header and read back as text."""
    path = f"{run_dir(spark, 'summary_csv')}/results_csv"
    write_results_csv(feed_to_raw_results(spark, data_dir), path)
    return read_results_csv(spark, path)


def sink_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two nightly batches by append, republish the first in replace mode."""
    table = f"{run_dir(spark, 'summary_table')}/results"
    first = feed_to_raw_results(spark, data_dir)
    # Materialize once: the three publishes below reuse the same records.
    staged = f"{table}_staged"
    first.write.mode("overwrite").parquet(staged)
    records = spark.read.parquet(staged)
    publish_results(records, table, NIGHTLY.batch_id, mode="append")
    publish_results(records, table, NEXT_NIGHT_BATCH, mode="append")
    publish_results(records, table, NIGHTLY.batch_id, mode="replace_batch")
    return read_results_table(spark, table)


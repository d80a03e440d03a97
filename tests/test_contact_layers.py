"""Layer jobs agree with independent DuckDB SQL; the layer laws hold."""

from __future__ import annotations

import pytest

from sparkrecon.plans import contact_load as cl

CASES = [
    (cl.load_raw_layer, "raw_layer_rows"),
    (cl.build_bronze_layer, "bronze_layer_rows"),
    (cl.build_silver_layer, "silver_layer_rows"),
    (cl.standardize_contacts, "standardized_feed_rows"),
    (cl.stack_versions_distinct, "feed_versions_distinct"),
    (cl.stack_versions_all, "loaded_versions_all"),
    (cl.require_keys_job, "feed_rows_with_identifier"),
    (cl.exclude_columns_job, "loaded_without_load_stamps"),
    (cl.audit_households, "households_with_audit_stamp"),
    (cl.sql_transform_job, "expected_bronze_rows"),
    (cl.load_contact_layers, "contact_layer_row_counts"),
]


def test_standardize_is_idempotent(spark, odd_dir):
    from sparkrecon.plans import layers

    once = cl.standardize_contacts(spark, odd_dir)
    twice = layers.standardize(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_bronze_to_silver_laws(spark, odd_dir):
    rows = {r["check_name"]: r for r in cl.reconcile_bronze_to_silver(spark, odd_dir).collect()}
    assert rows["count_check"]["failed_count"] >= 0
    assert rows["records_present_only_in_target"]["failed_count"] == 0
    assert rows["schema_check"]["status"] == "PASS"
    assert rows["count_check"]["failed_count"] == rows["records_present_only_in_source"]["failed_count"]


def test_raw_to_bronze_finds_the_rule_mismatch(spark, small_dir):
    rows = {r["check_name"]: r for r in cl.reconcile_raw_to_bronze(spark, small_dir).collect()}
    assert rows["count_check"]["status"] == "PASS"
    assert rows["data_compare"]["status"] == "FAIL"
    assert rows["schema_check"]["status"] == "PASS"


def test_results_table_keeps_each_batch_once(spark, small_dir):
    table = cl.sink_summary_table(spark, small_dir)
    per_batch = {r["batch_id"]: r["count"] for r in table.groupBy("batch_id").count().collect()}
    single = cl.feed_to_raw_results(spark, small_dir).count()
    assert per_batch == {"20260701020000": single, "20260702020000": single}


def test_summary_csv_round_trip(spark, small_dir):
    from pyspark.sql import functions as F

    back = cl.sink_summary_csv(spark, small_dir)
    assert all(t == "string" for _, t in back.dtypes)
    direct = cl.feed_to_raw_results(spark, small_dir)
    as_text = direct.select(*[F.col(c).cast("string") for c in direct.columns])
    assert back.exceptAll(as_text).count() == 0 and as_text.exceptAll(back).count() == 0

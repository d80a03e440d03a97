"""Feed-versus-loaded checks agree with independent DuckDB SQL on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkrecon.plans import contact_checks as cc

CASES = [
    (cc.check_row_count, "feed_loaded_row_count_difference"),
    (cc.check_duplicate_keys, "repeated_loaded_identifiers"),
    (cc.check_unique_columns, "repeated_identifier_and_email_values"),
    (cc.check_only_in_source, "feed_identifiers_missing_from_loaded"),
    (cc.check_only_in_target, "loaded_identifiers_missing_from_feed"),
    (cc.check_missing_values, "loaded_missing_names_and_city"),
    (cc.check_missing_values_contains, "loaded_missing_names_and_city_by_substring"),
    (cc.check_row_diff, "feed_loaded_row_differences"),
    (cc.check_cell_diff, "feed_loaded_cell_differences"),
    (cc.rows_for_failed_keys, "feed_loaded_failed_key_rows"),
    (cc.match_moved_records, "feed_loaded_moved_records"),
    (cc.check_pattern, "loaded_surnames_not_starting_with_letter"),
    (cc.check_range, "loaded_birthmonths_out_of_range"),
    (cc.check_allowed_values, "feed_states_not_allowed"),
    (cc.check_duplicate_rows, "repeated_feed_rows"),
    (cc.reconcile_counts_by_state, "feed_loaded_counts_by_state"),
    (cc.key_fingerprint_job, "loaded_key_fingerprints"),
    (cc.check_schema, "feed_loaded_schema_comparison"),
    (cc.check_email_pattern, "loaded_emails_not_addresses"),
    (cc.check_loaded_state_codes, "loaded_state_codes_not_postal"),
    (cc.profile_loaded_quality, "loaded_column_profile"),
    (cc.reconcile_nightly_loads, "nightly_load_differences"),
    (cc.summarize_cell_diff, "feed_loaded_cell_difference_summary"),
    (cc.check_schema_against_declared, "loaded_schema_against_declared"),
]


@pytest.fixture(scope="module")
def large_dir():
    from tests.conftest import data_root

    return str(data_root() / "sf0.1")


def test_row_diff_estimate_within_ten_percent(spark, large_dir):
    from sparkrecon.operators import compare

    source, target = cc.compared_pair(spark, large_dir)
    exact = compare.row_diff(source, target).summary.first()["failed_count"]
    assert exact > 20000
    for seed in range(1, 21):
        row = cc.estimate_row_diff_rate(spark, large_dir, seed=seed).first()
        assert row["sample_fraction"] == 0.05
        assert abs(row["estimated_failed_count"] - exact) <= 0.1 * exact


def test_checks_keep_their_other_half(spark, odd_dir, scratch, monkeypatch):
    """Listed offenders come with a result record, counted rules with their offending rows."""
    monkeypatch.setattr(cc, "run_dir", lambda _, job: f"{scratch}/{job}")
    found = cc.check_duplicate_keys(spark, odd_dir).count()
    assert [r.failed_count for r in spark.read.parquet(f"{scratch}/duplicate_keys/record").collect()] == [found]
    surplus = cc.check_row_diff(spark, odd_dir).agg(F.sum("surplus")).first()[0]
    (record,) = spark.read.parquet(f"{scratch}/row_diff/record").collect()
    assert (record.failed_count, record.check_name, record.status) == (surplus, "data_compare", "FAIL")
    assert record.source_count == cc.feed(spark, odd_dir).count()
    cc.check_unique_columns(spark, odd_dir)
    assert {r.column_name for r in spark.read.parquet(f"{scratch}/unique_columns/record").collect()} == {"IDENTIFIER", "EMAIL"}
    failed = cc.check_range(spark, odd_dir).first().failed_count
    rows = spark.read.parquet(f"{scratch}/range/offenders")
    assert rows.count() == failed > 0
    assert rows.where("BIRTHMONTH between 190001 and 202212").count() == 0

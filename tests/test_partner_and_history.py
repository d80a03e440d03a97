"""Partner files by column name, address histories, people tables and replaced tables."""

from __future__ import annotations

import uuid

import pytest

from sparkrecon.plans import address_history, contact_load, partner_files
from sparkrecon.plans.contact_checks import feed
from sparkrecon.plans.incremental import merge_feed_into_current, merge_into_table
from tests.bags import assert_same_bag, bag, sql_text

CASES = [
    (partner_files.check_schema_positions, "partner_header_positions"),
    (partner_files.load_partner_files, "partner_rows_by_name"),
    (address_history.build_address_history, "contact_address_periods"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(job(spark, data_dir), data_dir, sql_text(sql))


def test_fields_follow_their_names(spark):
    # Made-up lines, some of them broken on purpose.
    lines = ["﻿City, SURNAME,extra\r", 'Oslo,"Ek, ""B""",1\r', ",\"\",2", "a,b", 'a"b,c,d', '"open,c,d', ""]
    rows = [("f", i + 1, line) for i, line in enumerate(lines)] + [("no header", 2, "a,b,c")]
    parsed = partner_files.bind_by_name(
        spark.createDataFrame(rows, "file_name string, line_no int, line string"), ("surname", "city", "email")
    )
    assert sorted(map(tuple, parsed.rows.collect())) == [("f", 2, 'Ek, "B"', "Oslo", None), ("f", 3, "", None, None)]
    assert sorted(r.line_no for r in parsed.malformed.collect()) == [4, 5, 6]


def test_rerun_replaces_the_layers(spark, small_dir, odd_dir):
    contact_load.load_contact_layers(spark, small_dir)
    counts = {r.layer: r.row_count for r in contact_load.load_contact_layers(spark, odd_dir).collect()}
    assert counts == {name: spark.table(f"{name}_layer").count() for name in ("raw", "bronze", "silver")}


def test_batches_merge_into_the_stored_table(spark, small_dir):
    landed, table = feed(spark, small_dir), f"current_{uuid.uuid4().hex}"
    early = landed.where("landed_at < '2026-04-01'")
    for batch in (landed.subtract(early), early, early):
        merge_into_table(batch, table)
    whole = merge_feed_into_current(spark, small_dir)
    assert bag(spark.table(table).drop("source_file").collect()) == bag(whole.collect())

"""Checks of landed files against SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrecon.plans.landing_checks import check_declared_types, flag_unusual_files, typing_problem, unusual_files
from sparkrecon.plans.layers import CONTACT_COLUMNS
from tests.bags import assert_same_bag, sql_text


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_checks_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(flag_unusual_files(spark, data_dir), data_dir, sql_text("unusual_file_dates"))
    found = check_declared_types(spark, data_dir)
    assert_same_bag(found, data_dir, sql_text("values_fitting_declared_types"))
    assert found.where("status = 'FAIL'").count() > 0 and spark.table("values_unfit_for_type").count() > 0


def test_a_small_file_and_one_without_phones(spark):
    sizes = [10, 12, 11, 4, 10]
    rows = [(f"c_2026010{d + 1}.csv", None if d == 4 or i == 0 else "1") for d, n in enumerate(sizes) for i in range(n)]
    landed = spark.createDataFrame([*rows, ("backfill.csv", "1")], "source_file string, phone string")
    landed = landed.select("*", *[F.lit("x").alias(c) for c in CONTACT_COLUMNS if c != "phone"])
    found = unusual_files(landed, 3)
    assert found.count() == 5 * 19
    failed = {(r.file_date.day, r.measure, r.value, r.lowest, r.highest) for r in found.where("status = 'FAIL'").collect()}
    assert failed == {(4, "rows", 4.0, 10.0, 12.0), (4, "phone", 0.25, 1 / 12, 0.1), (5, "phone", 1.0, 1 / 12, 0.25)}
    assert found.where(F.col("status").isNull()).agg(F.max("file_date")).first()[0] == dt.date(2026, 1, 3)


def test_values_that_a_number_type_takes(spark):
    cases = [
        ("7", "integer", None),
        ("-7", "integer", None),
        (None, "integer", None),
        ("007", "integer", "altered"),
        (" 7", "integer", "altered"),
        ("+7", "integer", "altered"),
        ("2147483648", "integer", "rejected"),
        ("2147483648", "long", None),
        ("9" * 40, "long", "rejected"),
        ("0" * 40 + "7", "long", "altered"),
        ("10000000000", "decimal(10,0)", "rejected"),
        ("", "integer", "rejected"),
        ("7.0", "integer", "rejected"),
        ("٧", "integer", "rejected"),
        ("7\n", "integer", "rejected"),
    ]
    for text, declared, want in cases:
        row = spark.createDataFrame([(text,)], "v string").select(typing_problem(F.col("v"), declared)).first()
        assert row[0] == want, (text, declared)

"""Repairing loaded tables: what stays, what goes and what is added."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkrecon.operators.repair import repair
from sparkrecon.plans.repairs import repair_loaded_layer
from tests.bags import assert_same_bag, bag, sql_text


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_layer_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(repair_loaded_layer(spark, data_dir), data_dir, sql_text("repaired_loaded_rows"))
    # Right rows keep all they had, and nothing that was there is lost without a trace.
    old = bag(spark.read.parquet(f"{data_dir}/contact_loaded.parquet").collect())
    new, removed = (bag(spark.table(t).collect()) for t in ("loaded_layer", "loaded_layer_removed"))
    kept = old - removed
    assert removed - old == Counter() and kept - new == Counter()
    assert {row[18] for row in new - kept} <= {"20260701020000"}


def test_first_rows_stay_and_a_second_repair_changes_nothing(spark):
    expected = spark.createDataFrame([(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")], "id int, `a name` string")
    actual = spark.createDataFrame(
        [(1, "n2", "a"), (1, "n1", "a"), (2, "n3", None), (2, "n1", None), (2, "n2", None), (3, "n1", "C"), (3, None, "c")],
        "id int, night string, `a name` string",
    )
    stamps = {"night": F.lit("new")}
    mended = repair(expected, actual, stamps)
    want = [(1, "n1", "a"), (1, "n2", "a"), (1, "new", "a"), (2, "n1", None), (2, "n2", None), (3, None, "c")]
    assert bag(mended.table.collect()) == bag(want)
    assert bag(mended.removed.collect()) == bag([(2, "n3", None), (3, "n1", "C")])
    again = repair(expected, mended.table, {"night": F.lit("newer")})
    assert bag(again.table.collect()) == bag(mended.table.collect()) and again.removed.count() == 0


def test_a_row_that_repeats_a_lot(spark):
    night = (F.col("id") % 3).cast("string").alias("night")
    actual = spark.range(90_000).select(F.lit(7).alias("value"), night)
    expected = spark.range(50_000).select(F.lit(7).alias("value"))
    mended = repair(expected, actual, {"night": F.lit("new")})
    assert sorted(map(tuple, mended.table.groupBy("night").count().collect())) == [("0", 30_000), ("1", 20_000)]
    assert sorted(map(tuple, mended.removed.groupBy("night").count().collect())) == [("1", 10_000), ("2", 30_000)]

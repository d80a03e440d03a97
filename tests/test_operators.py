"""Operator semantics on small invented tables, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkrecon.functions.names import drop_columns
from sparkrecon.operators import compare, quality
from sparkrecon.operators.reshape import stack_versions
from sparkrecon.operators.results import Labels

PAIR_SCHEMA = "id int, name string, tier string, score double"
SRC = [
    (1, "Iris", "A", 10.0),
    (2, "Nadia", "B", 20.0),
    (3, "Otto", "A", 30.0),
    (3, "Otto", "A", 30.0),
    (4, "9lives", "Z", 150.0),
    (5, None, None, None),
    (6, "", "B", 0.0),
    (7, "NA", "A", 100.0),
]
TGT = [
    (1, "Iris", "A", 10.0),
    (2, "Nadia", "B", 21.0),
    (3, "Otto", "A", 30.0),
    (5, "Remy", None, None),
    (6, "", "B", 0.0),
    (7, "NA", "A", 100.0),
    (8, "Wren", "B", 40.0),
]


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture()
def pair(spark):
    return spark.createDataFrame(SRC, PAIR_SCHEMA), spark.createDataFrame(TGT, PAIR_SCHEMA)


def failed(result):
    return [r["failed_count"] for r in result.summary.collect()]


def test_small_pair_counts(pair, ansi):
    src, tgt = pair
    assert failed(compare.row_count(src, tgt)) == [1]
    assert failed(compare.row_count(tgt, src)) == [-1]
    assert failed(quality.duplicate_keys(src, "id")) == [1]
    assert failed(quality.unique_columns(src, "name, tier")) == [1, 2]
    only_s, only_t = compare.key_presence(src, tgt, ["id"])
    assert failed(only_s) == [2] and failed(only_t) == [1]
    assert failed(quality.missing_values(src, "name")) == [3]
    assert failed(quality.missing_values(src, "name", match="contains")) == [4]
    assert failed(compare.row_diff(src, tgt)) == [7]
    assert failed(quality.pattern_check(src, "name")) == [2]
    assert failed(quality.range_check(src, "score", 0, 100)) == [1]
    assert failed(quality.allowed_values_check(src, "tier", "A, B")) == [1]


def test_cell_diff_null_rules(pair, ansi):
    src, tgt = pair
    cells = compare.cell_diff(src, tgt, ["id"]).collect()
    assert sorted((r.id, r.column_name) for r in cells) == [(2, "score"), (5, "name")]
    hidden = compare.cell_diff(src, tgt, ["id"], ignore_nulls=True).collect()
    assert [(r.id, r.column_name, r.source_value, r.target_value) for r in hidden] == [(2, "score", "20.0", "21.0")]


def test_key_presence_is_a_bag_difference_not_an_anti_join(pair):
    src, tgt = pair
    details = {r.id: r.surplus for r in compare.key_presence(src, tgt, ["id"])[0].details.collect()}
    assert details == {3: 1, 4: 1}
    anti = src.join(tgt, "id", "left_anti").count()
    assert anti == 1


def test_presence_difference_equals_count_difference(pair):
    src, tgt = pair
    only_s, only_t = compare.key_presence(src, tgt, ["id"])
    assert failed(only_s)[0] - failed(only_t)[0] == failed(compare.row_count(src, tgt))[0]


def test_text_versus_number_compares_as_text(spark, ansi):
    src = spark.createDataFrame([("007",), ("4/12",)], "code string")
    tgt = spark.createDataFrame([(7,), (412,)], "code int")
    assert failed(compare.row_diff(src, tgt)) == [4]
    assert failed(compare.schema_check(src, tgt)) == [1]


def test_swapped_columns_align_by_name_not_position(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, id int")
    assert failed(compare.schema_check(a, b)) == [0]
    assert failed(compare.row_diff(a, b)) == [0]
    assert failed(compare.row_diff(a, b, by="position")) == [2]


def test_missing_values_on_non_text_columns(spark, ansi):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (None, "2024-01-01", 1.0), (3, "2024-01-02", None)], "i int, d string, x double"
    ).withColumn("d", F.to_date("d"))
    assert failed(quality.missing_values(df, "i, d, x")) == [1, 1, 2]


def test_two_null_keys_are_one_repeated_key(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "k int")
    assert failed(quality.duplicate_keys(df, "k")) == [1]


def test_empty_sides_still_report_every_check(spark):
    empty = spark.createDataFrame([], PAIR_SCHEMA)
    for result in (
        compare.row_count(empty, empty),
        compare.key_presence(empty, empty, ["id"])[0],
        compare.row_diff(empty, empty),
        quality.duplicate_keys(empty, "id"),
        quality.missing_values(empty, "name, tier"),
        quality.unique_columns(empty, "name, tier"),
    ):
        rows = result.summary.collect()
        assert rows and all(r["failed_count"] == 0 and r["status"] == "PASS" for r in rows)


def test_awkward_column_names(spark):
    cols = ["a b", "a.b", "a#", "a-b", "count"]
    schema = ", ".join(f"`{c}` string" for c in cols)
    df = spark.createDataFrame([("1", "2", "3", "4", "5"), ("1", "2", "3", "4", "5")], schema)
    assert failed(quality.duplicate_keys(df, ["a b", "a.b"])) == [1]
    assert failed(quality.missing_values(df, cols)) == [0] * 5
    assert failed(quality.unique_columns(df, cols)) == [1] * 5
    assert failed(compare.row_diff(df, df)) == [0]
    assert len(compare.cell_diff(df, df.limit(1), ["a b"]).collect()) == 0
    assert drop_columns(df, " A.B , COUNT, nothing").columns == ["a b", "a#", "a-b"]


def test_fingerprint_separates_concatenation_and_null(spark):
    from sparkrecon.functions.values import key_fingerprint
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "23"), (12, "3"), (None, "3"), (1, ""), (1, None)], "a int, b string")
    fp = df.select(key_fingerprint((F.col("a"), T.IntegerType()), (F.col("b"), T.StringType())).alias("f"))
    values = [r.f for r in fp.collect()]
    assert len(set(values)) == 5 and all(v and len(v) == 64 for v in values)


def test_stacking_versions(spark):
    rows = [("1", "a", "b"), ("1", "a", "b"), ("2", "c", None)]
    df = spark.createDataFrame(rows, "id string, addr string, addr_prev string")
    distinct = stack_versions(df, ["id", "addr"], {"addr": "addr_prev"}, distinct=True)
    everything = stack_versions(df, ["id", "addr"], {"addr": "addr_prev"})
    assert distinct.count() == 4 and everything.count() == 6


def test_schema_check_counts_columns(spark):
    a = spark.createDataFrame([], "Identifier int, surname string, zipcode string, phone string")
    b = spark.createDataFrame([], "identifier int, Surname string, zipcode int, phone bigint, extra string")
    details = {r.column_name: r.status for r in compare.schema_check(a, b).details.collect()}
    assert details == {"identifier": "PASS", "surname": "PASS", "zipcode": "FAIL", "phone": "FAIL", "extra": "FAIL"}
    row = compare.schema_check(a, b, Labels("a", "b")).summary.first()
    assert (row.source_count, row.target_count, row.failed_count) == (4, 5, 3)


def test_declared_type_names(spark):
    assert compare.short_type("Integer") == "int"
    assert compare.short_type("long") == "bigint"
    assert compare.short_type("decimal(10, 0)") == "decimal(10,0)"
    assert compare.short_type("timestamp") == "timestamp"


def test_repeat_rows_exact_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5), ("d", None), ("e", 70000)], "k string, n bigint")
    out = compare.repeat_rows(df, F.col("n"), chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 5, "e": 70000}
    assert out.columns == ["k", "n"]


def test_numbers_of_different_types_compare_by_value(spark):
    a = spark.sql("select 2 as n, cast(1.5 as decimal(3,2)) as d union all select 3, cast(1.25 as decimal(3,2))")
    b = spark.sql("select 2.0D as n, cast(1.5 as decimal(9,4)) as d union all select 3.5D, cast(1.25 as decimal(9,4))")
    assert {(r.n, r.side) for r in compare.row_diff(a, b).details.collect()} == {(3.0, "source"), (3.5, "target")}


def test_cells_of_a_key_with_many_rows_are_counted_without_pairs(spark):
    a = spark.range(100_000).selectExpr("1 as k", "id % 2 as v", "'x' as same")
    b = spark.range(100_000).selectExpr("1 as k", "0L as v", "'x' as same")
    got = [tuple(r) for r in compare.cell_diff_summary(a, b, ["k"]).collect()]
    assert got == [("v", 50_000 * 100_000, 1)]

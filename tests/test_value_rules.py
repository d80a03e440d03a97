"""Rules on single values, with expected results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions import values as v
from sparkrecon.plans.feed_quality import parse_csv_lines


def failing(df, condition) -> list:
    return sorted(r[0] for r in df.where(condition).collect())


def test_allowed_value_of_another_type_hides_nothing(spark):
    df = spark.createDataFrame([(1,), (99,), (250,), (None,)], "n int")
    assert failing(df, v.fails_allowed(F.col("n"), T.IntegerType(), ["1", "2"])) == [99, 250]
    assert failing(df, v.fails_allowed(F.col("n"), T.IntegerType(), ["1", "2", "n/a"])) == [99, 250]


def test_range_bounds_keep_their_decimals(spark):
    df = spark.createDataFrame([(0,), (1,), (100,), (101,), (250,), (None,)], "n int")
    assert failing(df, v.fails_range(F.col("n"), T.IntegerType(), "0", "100.5")) == [101, 250]
    assert failing(df, v.fails_range(F.col("n"), T.IntegerType(), "0.5", None)) == [0]
    with pytest.raises(ValueError, match="no number"):
        v.fails_range(F.col("n"), T.IntegerType(), "low", None)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_inclusive_bounds_of_fractions(spark, kind):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.11,), (-0.1,)], f"n {kind}")
    failed = [round(x, 2) for x in failing(df, v.fails_range(F.col("n"), df.schema["n"].dataType, 0, "0.1"))]
    assert failed == [-0.1, 0.11]


def test_identifier_is_digits_to_the_very_end(spark):
    texts = ["12345678", " 42 ", "12345678\r", "12345678\n", "12345678901", "1.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(v.identifier_to_decimal(F.col("t"), T.StringType())).collect()]
    assert [None if x is None else int(x) for x in found] == [12345678, 42, None, None, None, None, None, None]


def test_long_quoted_fields_parse(spark):
    long, quotes = "x" * 200_000, '""' * 50_000
    lines = [("f", 1, "a,b"), ("f", 2, f'"{long}",1'), ("f", 3, f'"{quotes}",2'), ("f", 4, '"open,3')]
    parsed = parse_csv_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"), ("a", "b"))
    rows = {r["b"]: r["a"] for r in parsed.rows.collect()}
    assert rows == {"1": long, "2": '"' * 50_000}
    assert [r["line_no"] for r in parsed.malformed.collect()] == [4]


def test_packed_texts_keep_values_and_their_order(spark):
    # Made up for the test: control characters that also separate packed texts, and bytes that are no UTF-8.
    parts = ["NULL", "''", "'\\u0000'", "'\\u0001'", "'\\u0001\\u0001\\u0002'", "'\\u0002'", "'a'", "'a\\u0000'", "'a b'", "'é😀'", "CAST(X'61FF00' AS string)"]
    one = spark.sql(f"SELECT explode(array({', '.join(parts)})) AS v")
    rows = one.selectExpr("v AS a").crossJoin(one.selectExpr("v AS b")).withColumn("packed", v.pack_texts([F.col("a"), F.col("b")]))
    rows = rows.persist()
    a, b = v.unpack_texts(F.col("packed"), 2)
    assert rows.where(a.eqNullSafe(F.col("a")) & b.eqNullSafe(F.col("b"))).count() == len(parts) ** 2
    as_bytes = lambda df: [tuple(r) for r in df.selectExpr("CAST(a AS binary)", "CAST(b AS binary)").collect()]
    assert as_bytes(rows.orderBy("packed")) == as_bytes(rows.orderBy("a", "b"))
    assert rows.select("packed").distinct().count() == len(parts) ** 2

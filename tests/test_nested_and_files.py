"""Nested-data and file round-trip jobs agree with DuckDB SQL over the stored tables."""

from __future__ import annotations

import pytest

from sparkrecon.plans import exports


def test_exports_are_compared_without_sending_rows(spark, small_dir, capsys):
    exports.export_layer_files(spark, small_dir).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_checksum_tells_tables_apart(spark):
    def checksum(*rows):
        return exports.bag_checksum(spark.createDataFrame(rows, "a string, b string")).first()

    rows = [("x", None), ("x", None), ("", "x"), ("y", "z")]
    assert checksum(*rows) == checksum(*reversed(rows))
    others = [[], rows[1:], [*rows, rows[0]], [*rows[1:], rows[3]], [(None, "x"), *rows[1:]], [(b, a) for a, b in rows]]
    assert len({checksum(*other) for other in (rows, *others)}) == 1 + len(others)


def test_flatten_names_collide_as_parent_child(spark):
    from sparkrecon.operators.reshape import flatten_nested

    df = spark.createDataFrame([((1,), (2,))], "a struct<id:int>, b struct<id:int>")
    assert flatten_nested(df).columns == ["a_id", "b_id"]


def test_sibling_arrays_multiply(spark):
    from sparkrecon.operators.reshape import flatten_nested

    df = spark.createDataFrame([(1, [1, 2], [3, 4, 5]), (2, None, [])], "id int, xs array<int>, ys array<int>")
    out = flatten_nested(df)
    assert out.where("id = 1").count() == 6
    assert out.where("id = 2").count() == 1


#: Bodies made up for the test: (text, is one document, number of people).
BODIES = [
    ('{"people": [{"age": "30"}, {"age": 30.5}, {"age": 7}]}', True, 3),
    ('  {"people": []}\n', True, 0),
    ("{}", True, None),
    ('{"people": [{}]} trailing', False, None),
    ('{"people": [{}]}{"people": [{}]}', False, None),
    ('{"people": [{}]},{"people": [{}]}', False, None),
    ('[{"people": [{}]}]', False, None),
    ('{"people": [{"age": 3', False, None),
    ('"{"', False, None),
    ('{"people": []},0] more', False, None),
    ('{"people": []},0]', False, None),
    ("[]", False, None),
    (" ", False, None),
    ("", False, None),
]

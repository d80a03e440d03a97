"""Search for key columns, against counting every set of columns."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest

from sparkrecon.operators import keys
from sparkrecon.operators.compare import align
from sparkrecon.operators.keys import smallest_keys
from sparkrecon.plans.contact_checks import compared_pair
from sparkrecon.plans.key_search import find_key_columns


def by_counting(sides, names, most=0.05) -> set:
    con, totals = duckdb.connect(), []
    for i, side in enumerate(sides):
        con.register(f"given{i}", side)
        con.execute(f"CREATE TABLE side{i} AS SELECT DISTINCT * FROM given{i}")
        totals.append(con.execute(f"SELECT count(*) FROM side{i}").fetchall()[0][0])
    for size in range(1, len(names) + 1):
        found = set()
        for chosen in combinations(names, size):
            groups = "SELECT count(*) AS n FROM side{} GROUP BY " + ", ".join(chosen)
            counts = [con.execute(f"SELECT coalesce(sum(n), 0)::BIGINT FROM ({groups.format(i)}) WHERE n > 1").fetchall()[0][0] for i in (0, 1)]
            if all(n <= most * total for n, total in zip(counts, totals)):
                found.add((",".join(chosen), size, *counts))
        if found:
            return found


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_contacts_match_counting(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pair = align(*compared_pair(spark, data_dir))
    assert set(map(tuple, find_key_columns(spark, data_dir).collect())) == by_counting(
        [pair.source.toArrow(), pair.target.toArrow()], pair.names
    )


def test_three_columns_and_nulls(spark):
    rows = [(a, b, c, "x") for a in ("1", "", None) for b in ("1", "", None) for c in ("1", "", None)]
    df = spark.createDataFrame(rows * 2, "a string, b string, c string, d string")
    found = smallest_keys(align(df, df), 0.0).collect()
    assert list(map(tuple, found)) == [("a,b,c", 3, 0, 0)]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert sorted(map(tuple, smallest_keys(align(df, df)).collect())) == [("a", 1, 0, 0), ("b", 1, 0, 0)]


def test_values_are_counted_over_many_small_groups(spark, monkeypatch):
    """What is exchanged are blocks of short hashes; equal values always end in one group."""
    monkeypatch.setattr(keys, "GROUP_ROWS", 20)
    rows = [(str(i // 2), str(i % 5), i % 3 != 0, i % 3 != 1) for i in range(300)]
    df = spark.createDataFrame(rows, f"a string, b string, {keys.SIDES[0]} boolean, {keys.SIDES[1]} boolean")
    sets = [(0,), (1,), (0, 1)]
    want = set()
    for n, members in enumerate(sets):
        counts = []
        for side in (2, 3):
            values = [tuple(r[i] for i in members) for r in rows if r[side]]
            counts.append(sum(values.count(v) > 1 for v in values))
        want.add((n, *counts))
    found = keys._ambiguous_rows(df, ["a", "b"], sets, len(rows))
    assert set(map(tuple, found.collect())) == want
    assert "block#" in found._jdf.queryExecution().optimizedPlan().toString()

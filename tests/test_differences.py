"""Pairing of changed records and the causes of their changes, against a plain greedy search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkrecon.operators.pairing import best_first, candidate_links
from sparkrecon.plans.contact_checks import check_row_count
from sparkrecon.plans.differences import cause_of_change, explain_load_differences, pair_changed_records
from sparkrecon.plans.layers import CONTACT_COLUMNS


def greedy(source: Counter, target: Counter, columns, rules, least) -> tuple[Counter, Counter, Counter]:
    """Pairs of rows and the rows left on both sides, by trying all pairs that fulfil a rule."""
    links = set()
    for rule in rules:
        at = [columns.index(c) for c in rule]
        groups = defaultdict(list)
        for t in target:
            groups[tuple(t[i] for i in at)].append(t)
        for s in source:
            key = tuple(s[i] for i in at)
            if all(v is not None and v.strip(" ").upper() not in ("", "NULL", "NONE", "NA") for v in key):
                links |= {(s, t) for t in groups[key]}
    order = lambda row: [(v is not None, (v or "").encode()) for v in row]
    alike = [(sum(a == b for a, b in zip(s, t)), s, t) for s, t in links]
    pairs = Counter()
    source, target = Counter(source), Counter(target)
    for _, s, t in sorted((x for x in alike if x[0] >= least), key=lambda x: (-x[0], order(x[1]), order(x[2]))):
        n = min(source[s], target[t])
        if n:
            pairs[s, t] += n
            source[s] -= n
            target[t] -= n
    return pairs, +source, +target


def test_a_value_that_all_rows_share_loses_no_pair(spark):
    columns, rules, draw = ["a", "b", "c", "d", "e"], [["a"], ["b", "c"]], random.Random(5)
    rows = [
        Counter(("same", *(draw.choice([None, "", *map(str, range(12))]) for _ in range(4))) for _ in range(400)) for _ in range(2)
    ]
    schema = "row long, left long, " + ", ".join(f"{c} string" for c in columns)
    order = lambda row: [(v is not None, v or "") for v in row]
    listed = [sorted(side, key=order) for side in rows]
    s, t = (spark.createDataFrame([(i, n[r], *r) for i, r in enumerate(side)], schema) for n, side in zip(rows, listed))
    found = best_first(candidate_links(s, t, columns, rules, 4)).collect()
    want, *_ = greedy(*rows, columns, rules, 4)
    assert Counter({(listed[0][r.s], listed[1][r.t]): r.pairs for r in found}) == want and want


def test_causes(spark):
    cases = [
        ("x", None, "nulled"),
        (None, "x", "filled"),
        (" x ", "x", "trimmed"),
        (" 007", "7", "number"),
        ("00", "0", "number"),
        ("Élan", "ÉLAN", "case"),
        ("Smith", "Smit", "cut"),
        ("Smith", "", "cut"),
        ("Smith", "mith", "other"),
        ("٠7", "7", "other"),
    ]
    df = spark.createDataFrame(cases, "s string, t string, want string")
    assert df.where(cause_of_change(F.col("s"), F.col("t")) != F.col("want")).collect() == []


def test_rows_meet_by_short_hashes_not_by_values(spark):
    """Long values are fetched for likely pairs only, so grouping doesn't move them once for every rule."""
    columns = ["a", "b", "c"]
    rows = [(i, 1, f"a{i}", f"b{i}", f"{i % 7}") for i in range(50)]
    schema = "row long, left long, a string, b string, c string"
    s = spark.createDataFrame(rows, schema)
    t = spark.createDataFrame([(i, n, a, b, None) for i, n, a, b, _ in rows], schema)
    found = candidate_links(s, t, columns, [["a"], ["b"]], 2, keep=["a"])
    assert {(r.s, r.t, r.equal, r.source_a, r.target_a, *map(tuple, r.changes)) for r in found.collect()} == {
        (i, i, 2, a, a, ("c", c, None)) for i, _, a, _, c in rows
    }
    assert "smallint) AS a#" in found._jdf.queryExecution().optimizedPlan().toString()

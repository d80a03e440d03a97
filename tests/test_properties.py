"""Property tests: the side-count checks agree with brute-force bag arithmetic."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkrecon.operators import compare, quality

row = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", "", None, "NA", " a"]))
table = st.lists(row, max_size=12)
SCHEMA = "k int, v string"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def failed(result):
    return result.summary.first()["failed_count"]


@SLOW
@given(a=table, b=table)
def test_row_diff_is_the_symmetric_bag_difference(spark, a, b):
    src, tgt = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    ca, cb = Counter(a), Counter(b)
    assert failed(compare.row_diff(src, tgt)) == sum(((ca - cb) + (cb - ca)).values())
    assert src.exceptAll(tgt).count() == sum((ca - cb).values())


@SLOW
@given(a=table, b=table)
def test_key_presence_laws(spark, a, b):
    src, tgt = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    only_s, only_t = compare.key_presence(src, tgt, ["k"])
    ka, kb = Counter(r[0] for r in a), Counter(r[0] for r in b)
    assert failed(only_s) == sum((ka - kb).values())
    assert failed(only_t) == sum((kb - ka).values())
    assert failed(only_s) - failed(only_t) == len(a) - len(b)
    swapped_s, swapped_t = compare.key_presence(tgt, src, ["k"])
    assert (failed(swapped_s), failed(swapped_t)) == (failed(only_t), failed(only_s))


@SLOW
@given(a=table)
def test_a_table_compared_with_itself_passes(spark, a):
    df = spark.createDataFrame(a, SCHEMA)
    assert failed(compare.row_count(df, df)) == 0
    assert failed(compare.row_diff(df, df)) == 0
    assert compare.cell_diff(df, df, ["k"]).count() == 0


@SLOW
@given(a=table)
def test_duplicate_keys_count_repeated_values(spark, a):
    df = spark.createDataFrame(a, SCHEMA)
    counts = Counter(r[0] for r in a)
    assert failed(quality.duplicate_keys(df, "k")) == sum(1 for n in counts.values() if n > 1)


@SLOW
@given(a=table, b=table)
def test_cell_diff_matches_brute_force_pairs(spark, a, b):
    src, tgt = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    ca, cb = Counter(a), Counter(b)
    failing = {r[0] for r in (ca - cb) + (cb - ca) if r[0] is not None}
    expected = Counter()
    for s in a:
        for t in b:
            if s[0] in failing and s[0] == t[0] and s[1] != t[1]:
                expected[(s[0], "v", s[1], t[1])] += 1
    got = Counter(tuple(r) for r in compare.cell_diff(src, tgt, ["k"]).collect())
    assert got == expected


field = st.one_of(
    st.none(),
    st.just(""),
    st.text(alphabet=st.sampled_from(list('ab ,"é\r\t') + ["x", "Z", "1"]), max_size=6),
)


def _encode(value, force_quotes):
    if value is None:
        return ""
    if value == "" or force_quotes or any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@SLOW
@given(rows=st.lists(st.tuples(st.lists(field, min_size=18, max_size=18), st.booleans()), min_size=1, max_size=6))
def test_csv_lines_round_trip(spark, rows):
    from sparkrecon.plans.feed_quality import parse_csv_lines
    from sparkrecon.plans.layers import CONTACT_COLUMNS

    # Made-up lines for the test; line 1 is a header and is skipped.
    lines = [("f", 1, "header")]
    for i, (values, quote_all) in enumerate(rows, start=2):
        text = ",".join(_encode(v, quote_all) for v in values)
        if text.endswith("\r") or text == "":
            continue
        lines.append(("f", i, text))
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = {r.line_no: tuple(r[c] for c in CONTACT_COLUMNS) for r in parse_csv_lines(df).rows.collect()}
    expected = {i: tuple(values) for i, (values, _) in enumerate(rows, start=2) if i in {ln for _, ln, _ in lines}}
    assert parsed == expected


NESTED_SCHEMA = "id int, a struct<x:int,y:string>, xs array<int>, ys array<struct<p:int,qs:array<string>>>"
small_list = lambda inner: st.one_of(st.none(), st.lists(inner, max_size=3))
nested_row = st.tuples(
    st.integers(0, 5),
    st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["u", None]))),
    small_list(st.one_of(st.none(), st.integers(0, 3))),
    small_list(st.one_of(st.none(), st.tuples(st.integers(0, 3), small_list(st.sampled_from(["m", "n", None]))))),
)


def _brute_flatten(row):
    rid, a, xs, ys = row
    x, y = a if a is not None else (None, None)
    out = []
    for xv in (xs if xs else [None]):
        for yv in (ys if ys else [None]):
            p, qs = yv if yv is not None else (None, None)
            for q in (qs if qs else [None]):
                out.append((rid, x, y, xv, p, q))
    return out


@SLOW
@given(rows=st.lists(nested_row, max_size=6))
def test_flatten_nested_matches_brute_force(spark, rows):
    from sparkrecon.operators.reshape import flatten_nested

    df = spark.createDataFrame(rows, NESTED_SCHEMA)
    out = flatten_nested(df)
    assert out.columns == ["id", "x", "y", "xs", "p", "qs"]
    expected = Counter(t for r in rows for t in _brute_flatten(r))
    assert Counter(tuple(r) for r in out.collect()) == expected

"""Feed-quality jobs agree with DuckDB SQL; approximate profiles stay within their bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkrecon.plans import feed_quality as fq
from sparkrecon.plans.contact_checks import feed, loaded
from tests.bags import assert_same_bag, sql_text

CASES = [
    (fq.parse_feed_lines, "parsed_feed_lines"),
    (fq.quarantine_bad_feed_rows, "feed_rows_failing_rules"),
    (fq.late_rows_by_file, "late_rows_per_file"),
    (fq.profile_table_quality, "feed_column_profile"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(job(spark, data_dir), data_dir, sql_text(sql))


def test_csv_line_edge_cases(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, CR endings and breakage.
    good = 'a,"b,1","say ""hi""",,""' + "," * 13
    rows = [
        ("f", 1, "Identifier,Surname"),
        ("f", 2, good),
        ("f", 3, good + "\r"),
        ("f", 4, ""),
        ("f", 5, "\r"),
        ("f", 6, "a,b"),
        ("f", 7, '"open,' + "," * 17),
        ("f", 8, good + ",extra"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = fq.parse_csv_lines(lines)
    out = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(out) == [2, 3]
    r = out[2]
    assert (r.identifier, r.surname, r.given_name, r.middle_initial, r.suffix) == ("a", "b,1", 'say "hi"', None, "")
    assert r.birthmonth is None
    assert sorted(x.line_no for x in parsed.malformed.collect()) == [6, 7, 8]


def test_clean_and_quarantined_cover_every_row(spark, odd_dir):
    df = feed(spark, odd_dir)
    split = fq.quarantine_rows(df)
    failing_rows = df.count() - split.clean.count()
    distinct_failed = split.quarantined.where(F.col("rule") == "identifier").count()
    assert failing_rows >= distinct_failed
    assert split.quarantined.count() >= failing_rows


def test_approx_distinct_within_five_percent(spark, medium_dir):
    df = feed(spark, medium_dir)
    approx = {r.column_name: r.approx_distinct for r in fq.approx_distinct(df).collect()}
    for c in df.columns:
        exact = df.select(F.countDistinct(F.col(c))).first()[0]
        assert abs(approx[c] - exact) <= 0.05 * max(exact, 1), c


def test_quantiles_within_rank_error(spark, medium_dir):
    df = loaded(spark, medium_dir).where(F.col("BIRTHMONTH").isNotNull())
    values = sorted(r[0] for r in df.select("BIRTHMONTH").collect())
    n = len(values)
    for r in fq.approx_value_quantiles(spark, medium_dir).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.probability * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n + 1


def test_frequent_values_bounds(spark, medium_dir):
    df = feed(spark, medium_dir)
    n = df.count()
    got = {(r.column_name, r.value): r.approx_count for r in fq.approx_frequent_values(spark, medium_dir).collect()}
    for c in fq.FREQUENT_COLUMNS:
        exact = {r[0]: r[1] for r in df.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        for v, cnt in exact.items():
            if cnt > 0.01 * n:
                assert (c, v) in got
                assert abs(got[(c, v)] - cnt) <= 0.001 * n
            if cnt < 0.005 * n:
                assert (c, v) not in got

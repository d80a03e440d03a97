"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sparkrecon.operators import compare, quality
from sparkrecon.plans.incremental import merge_into_current

N = 6000


def _sides(spark):
    # Made-up rows for the test: key 0 holds a third of each side; values cycle so the
    # hot key has a few distinct rows, and every 7th target row differs.
    ids = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 5).cast("string").alias("a"),
        (F.col("id") % 4).cast("string").alias("b"),
        F.col("id").alias("n"),
    )
    src = ids.select("k", "a", "b")
    tgt = ids.select("k", F.when(F.col("n") % 7 == 0, F.lit("x")).otherwise(F.col("a")).alias("a"), "b")
    return src, tgt


def test_hot_key_row_and_cell_differences(spark):
    src, tgt = _sides(spark)
    s_rows, t_rows = [tuple(r) for r in src.collect()], [tuple(r) for r in tgt.collect()]
    cs, ct = Counter(s_rows), Counter(t_rows)
    assert compare.row_diff(src, tgt).summary.first()["failed_count"] == sum(((cs - ct) + (ct - cs)).values())
    failing = {r[0] for r in (cs - ct) + (ct - cs)}
    # Brute force by value counts per (key, column): pairs = S(a) * T(b) for a != b.
    expected = Counter()
    for col in (1, 2):
        sv, tv = Counter(), Counter()
        for r in s_rows:
            if r[0] in failing:
                sv[(r[0], r[col])] += 1
        for r in t_rows:
            if r[0] in failing:
                tv[(r[0], r[col])] += 1
        for (k, a), ns in sv.items():
            for (k2, b), nt in tv.items():
                if k == k2 and a != b:
                    expected[(k, "ab"[col - 1], a, b)] += ns * nt
    got = compare.cell_diff(src, tgt, ["k"]).groupBy("k", "column_name", "source_value", "target_value").count()
    assert {tuple(r[:4]): r[4] for r in got.collect()} == dict(expected)


def test_hot_key_counts_and_upsert(spark):
    src, _ = _sides(spark)
    dup = quality.duplicate_keys(src, "k").details.where("k = 0").first()
    assert dup["occurrences"] == N // 3
    feed = src.select(
        F.col("k").cast("string").alias("identifier"),
        *[F.col(c).alias(c) for c in ("a", "b")],
    )
    from sparkrecon.plans.layers import CONTACT_COLUMNS

    full = feed.select(
        "identifier",
        *[F.lit(None).cast("string").alias(c) for c in CONTACT_COLUMNS[1:16]],
        F.col("a").alias("phone"),
        F.col("b").alias("birthmonth"),
        F.lit("f.csv").alias("source_file"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("landed_at"),
    )
    current = merge_into_current(None, full)
    hot = current.where("contact_id = 0").collect()
    assert len(hot) == 1 and (hot[0]["phone"], hot[0]["birthmonth"]) == ("4", "3")

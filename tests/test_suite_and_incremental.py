"""Suites, reconciliations, incremental loads and the current-contact merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkrecon.plans import contact_load as cl
from sparkrecon.plans import incremental, layers
from sparkrecon.plans.contact_checks import feed


def _case(case_id, flag, check, source="a", target="b"):
    settings = [source, target, "parquet", "parquet"] + ["NOT APPL"] * 6 + ["id", "id", "id"] + ["NOT APPL"] * 5
    return (case_id, flag, check, *settings)


def test_incremental_resume_loads_each_day_once(spark, odd_dir, scratch):
    df = feed(spark, odd_dir)
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    day = incremental.landing_date(df)
    days = sorted(r[0] for r in df.select(day).distinct().collect())
    early, middle = df.where(day < days[5]), df.where(day < days[12])
    first = incremental.load_landing_days(spark, early, raw, ledger, "2026-07-01 02:00:00", "u")
    assert len(first) == 5
    # A stop after the data write but before the ledger write: the same days come back.
    lost = incremental.read_ledger(spark, ledger).where(~F.col("landing_date").isin(first[:3]))
    lost.write.mode("overwrite").parquet(f"{scratch}/ledger_kept")
    kept = spark.read.parquet(f"{scratch}/ledger_kept")
    kept.write.partitionBy("landing_date").mode("overwrite").parquet(ledger)
    incremental.load_landing_days(spark, middle, raw, ledger, "2026-07-01 02:00:00", "u", days_per_write=2)
    incremental.load_landing_days(spark, df, raw, ledger, "2026-07-01 02:00:00", "u")
    assert incremental.load_landing_days(spark, df, raw, ledger, "2026-07-01 02:00:00", "u") == []
    loaded = incremental.read_raw_batches(spark, raw).select(*layers.CONTACT_COLUMNS)
    expected = layers.raw_layer(df, cl.NIGHTLY).select(*layers.CONTACT_COLUMNS)
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    days = incremental.read_ledger(spark, ledger).groupBy("landing_date").count()
    assert days.where("count > 1").count() == 0


def test_rows_that_land_late_on_a_recorded_day_are_loaded(spark, odd_dir, scratch):
    df = feed(spark, odd_dir).where("landed_at is not null and identifier is not null")
    day = df.select(incremental.landing_date(df)).first()[0]
    late = df.where(incremental.landing_date(df) == day).limit(1)
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    assert day in incremental.load_landing_days(spark, df, raw, ledger)
    before = incremental.read_raw_batches(spark, raw).count()
    assert incremental.load_landing_days(spark, df.unionAll(late), raw, ledger) == [day]
    assert incremental.read_raw_batches(spark, raw).count() == before + 1
    assert incremental.read_ledger(spark, ledger).where(F.col("landing_date") == day).count() == 1


def test_later_runs_go_on_from_earlier_ones(spark, odd_dir, scratch):
    df = feed(spark, odd_dir).where("landed_at is not null")
    middle = df.agg(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("landed_at").cast("timestamp")) < middle
    table = f"{scratch}/contact_feed.parquet"
    for i, part in enumerate((df.where(early), df.where(~early), df)):
        part.write.mode("overwrite").parquet(table)
        spark.catalog.refreshByPath(table)
        loaded = incremental.load_feed_files_incremental(spark, scratch)
        current = incremental.merge_feed_into_current(spark, scratch)
        assert loaded.agg(F.sum("rows_landed")).first()[0] == part.count()
        if i == 1:
            # Only the second half is in the feed now, but nothing of the first is lost.
            assert current.exceptAll(incremental.merge_into_current(None, df).drop("source_file")).count() == 0
            assert current.count() > incremental.merge_into_current(None, part).count()
    base = incremental.lasting_dir(spark, "incremental_raw", scratch)
    raw = incremental.read_raw_batches(spark, f"{base}/raw")
    assert raw.count() == df.where(layers.has_identifier(df)).count()


def test_merge_order_and_replays_do_not_matter(spark, odd_dir):
    df = feed(spark, odd_dir)
    once = incremental.merge_into_current(None, df)
    parts = df.randomSplit([0.3, 0.3, 0.4], seed=7)
    current = None
    for p in (parts[2], parts[0], parts[1], parts[0]):
        current = incremental.merge_into_current(current, p).cache()
    assert once.exceptAll(current).count() == 0 and current.exceptAll(once).count() == 0

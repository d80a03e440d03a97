"""Streaming jobs: results after a stop and restart equal the batch jobs' results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkrecon.plans import feed_quality, layers
from sparkrecon.plans.contact_checks import feed
from sparkrecon.streaming import contacts as sc

SPLIT = "2026-04-01 00:00:00"


def _land(df, time_col, landing, wave):
    cut = F.col(time_col) < F.lit(SPLIT).cast("timestamp_ntz")
    part = df.where(cut if wave == 1 else ~cut).withColumn("day", F.to_date(time_col))
    part.write.partitionBy("day").mode("append").parquet(landing)


def _run(spark, df, time_col, schema, base, start):
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    for wave in (1, 2):
        _land(df, time_col, landing, wave)
        q = start(sc.read_landing_stream(spark, landing, schema, max_files_per_trigger=50), checkpoint)
        q.awaitTermination(600)
        assert not q.isActive and q.exception() is None
        # A restart with nothing new must not change anything.
        q = start(sc.read_landing_stream(spark, landing, schema, max_files_per_trigger=50), checkpoint)
        q.awaitTermination(600)


def _same_bag(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd_feed(spark, odd_dir):
    return feed(spark, odd_dir)


def test_raw_layer_stream(spark, odd_feed, tmp_path):
    base = str(tmp_path)
    _run(spark, odd_feed, "landed_at", sc.FEED_SCHEMA, base, lambda s, c: sc.start_raw_layer_load(s, f"{base}/raw", c, "etl"))
    out = spark.read.parquet(f"{base}/raw")
    _same_bag(out.select(*layers.CONTACT_COLUMNS), layers.raw_layer(odd_feed, layers.LoadParams("x")).select(*layers.CONTACT_COLUMNS))
    assert out.where("create_user <> 'etl' or batch_date is null").count() == 0


def test_quality_counts_stream(spark, odd_feed, tmp_path):
    base = str(tmp_path)
    _run(spark, odd_feed, "landed_at", sc.FEED_SCHEMA, base,
         lambda s, c: sc.start_complete_table(sc.file_quality_counts(s), f"{base}/counts", c))
    _same_bag(spark.read.parquet(f"{base}/counts"), sc.file_quality_counts(odd_feed))


def test_late_rows_stream(spark, odd_feed, tmp_path):
    base = str(tmp_path)
    _run(spark, odd_feed, "landed_at", sc.FEED_SCHEMA, base,
         lambda s, c: sc.start_complete_table(sc.file_late_counts(s), f"{base}/late", c))
    _same_bag(sc.read_late_counts(spark, f"{base}/late"), feed_quality.late_rows(odd_feed))


def test_duplicate_keys_stream(spark, odd_feed, tmp_path):
    base = str(tmp_path)
    _run(spark, odd_feed, "landed_at", sc.FEED_SCHEMA, base,
         lambda s, c: sc.start_duplicate_key_tracking(s, f"{base}/log", c))
    batch = odd_feed.groupBy("identifier").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    _same_bag(sc.read_duplicate_keys(spark, f"{base}/log"), batch)

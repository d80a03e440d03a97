"""Generated contacts: deterministic, well-formed, and they flow through the layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkrecon.plans import layers
from sparkrecon.plans.synthetic import generate_contacts


def test_same_seed_same_rows_any_partitioning(spark):
    a = generate_contacts(spark, 500, seed=3, partitions=2)
    b = generate_contacts(spark, 500, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_contacts(spark, 500, seed=4)
    assert a.exceptAll(c).count() > 0


def test_shapes(spark):
    df = generate_contacts(spark, 2000, seed=1)
    assert df.columns == list(layers.CONTACT_COLUMNS)
    assert df.where(~F.col("identifier").rlike("^[0-9]{8}$")).count() == 0
    assert df.where(~F.col("birthmonth").rlike("^(19|20)[0-9]{2}(0[1-9]|1[0-2])$")).count() == 0
    assert df.where(F.col("primary_street_number").startswith("0")).count() > 0
    no_prev = df.where(F.col("city_prev").isNull()).count()
    assert 400 < no_prev < 1000

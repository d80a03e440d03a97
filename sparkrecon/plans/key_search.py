"""Propose the key columns that a control table's reconciliations need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.operators.compare import align
from sparkrecon.operators.keys import smallest_keys
from sparkrecon.plans.contact_checks import compared_pair


def find_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that identify contacts both in the feed and in the loaded layer."""
    return smallest_keys(align(*compared_pair(spark, data_dir)))

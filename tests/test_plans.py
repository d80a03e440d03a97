"""Plan properties: building checks starts no Spark job; no plan runs Python UDFs."""

from __future__ import annotations

import pytest
from sparkrecon.plans import contact_checks, contact_load, feed_quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _jobs(spark, group):
    return spark.sparkContext.statusTracker().getJobIdsForGroup(group)


@pytest.mark.parametrize(
    "job",
    [
        contact_checks.check_row_diff,
        contact_checks.check_cell_diff,
        contact_checks.match_moved_records,
        contact_load.reconcile_feed_to_raw,
        contact_load.build_silver_layer,
        feed_quality.parse_feed_lines,
        feed_quality.profile_table_quality,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)

"""The result record that every check produces, and the pair labels it carries.

A check returns a :class:`CheckResult`: ``summary`` holds result records (one per
check, or one per checked column), ``details`` holds the offending keys, rows or
cells. Both are lazy DataFrames; nothing runs until the caller asks for rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a result record, in order.
RESULT_COLUMNS = (
    "check_name",
    "source_name",
    "target_name",
    "source_type",
    "target_type",
    "source_count",
    "target_count",
    "failed_count",
    "column_name",
    "status",
    "batch_id",
)

RESULT_DDL = (
    "check_name string, source_name string, target_name string, source_type string, "
    "target_type string, source_count bigint, target_count bigint, failed_count bigint, "
    "column_name string, status string, batch_id string"
)

# Names under which each check reports itself in result records.
CHECK_NAMES = {
    "row_count": "count_check",
    "duplicate_keys": "duplicate",
    "unique_columns": "uniqueness_check",
    "only_in_source": "records_present_only_in_source",
    "only_in_target": "records_present_only_in_target",
    "missing_values": "null_value_check",
    "row_diff": "data_compare",
    "schema": "schema_check",
    "pattern": "name_check",
    "range": "column_range_check",
    "allowed_values": "column_value_reference_check",
}


@dataclass(frozen=True)
class Labels:
    """Names and formats of the compared datasets, and the batch id of the run."""

    source_name: str | None = None
    target_name: str | None = None
    source_type: str | None = None
    target_type: str | None = None
    batch_id: str | None = None

    def one_table(self) -> Labels:
        """Labels for a check that reads only the target: source fields become NULL."""
        return replace(self, source_name=None, source_type=None)


@dataclass
class CheckResult:
    summary: DataFrame
    details: DataFrame | None = None


def status_of(failed: Column) -> Column:
    """'PASS' when the failure count is 0, else 'FAIL' (NULL counts are errors)."""
    return F.when(failed == 0, F.lit("PASS")).when(failed.isNull(), F.lit("ERROR")).otherwise(F.lit("FAIL"))


def _lit_str(v: str | None) -> Column:
    return F.lit(v).cast("string")


def result_records(
    counts: DataFrame,
    check_name: str,
    labels: Labels,
    *,
    source_count: Column | None = None,
    target_count: Column | None = None,
    failed_count: Column | None = None,
    column_name: Column | str | None = None,
) -> DataFrame:
    """Project ``counts`` (typically a one-row aggregate) onto the result schema."""
    def as_long(c: Column | None) -> Column:
        return F.lit(None).cast("bigint") if c is None else c.cast("bigint")

    failed = as_long(failed_count)
    if column_name is None or isinstance(column_name, str):
        name_col = _lit_str(column_name)
    else:
        name_col = column_name.cast("string")
    return counts.select(
        F.lit(check_name).alias("check_name"),
        _lit_str(labels.source_name).alias("source_name"),
        _lit_str(labels.target_name).alias("target_name"),
        _lit_str(labels.source_type).alias("source_type"),
        _lit_str(labels.target_type).alias("target_type"),
        as_long(source_count).alias("source_count"),
        as_long(target_count).alias("target_count"),
        failed.alias("failed_count"),
        name_col.alias("column_name"),
        status_of(failed).alias("status"),
        _lit_str(labels.batch_id).alias("batch_id"),
    )


def records_of(
    offenders: DataFrame,
    check_name: str,
    target: DataFrame,
    source: DataFrame | None = None,
    *,
    failed: Column | int = 1,
    label: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """The result record that stored ``offenders`` add up to, so that a check computes them once.

    ``failed`` is what each offender counts for. With ``columns`` there is a record for each of
    these names, counted from the offenders that carry it as ``column_name``. The two sides are
    only counted, which reads no column of a file.
    """
    side = lambda df, own, other: df.select(
        F.lit(own).alias("_s"), F.lit(other).alias("_t"), F.lit(0).alias("_f"), F.lit(None).cast("string").alias("_c")
    )
    name = F.col("column_name") if columns else F.lit(label).cast("string")
    rows = side(target, 0, 1).union(offenders.select(F.lit(0), F.lit(0), failed if isinstance(failed, Column) else F.lit(failed), name))
    if source is not None:
        rows = rows.union(side(source, 1, 0))
    names = list(columns) or [label]
    mine = [F.col("_c") == c if columns else F.lit(True) for c in names]
    totals = rows.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("_s"),
        F.coalesce(F.sum("_t"), F.lit(0)).alias("_t"),
        F.array(
            *[
                F.struct(F.lit(c).cast("string").alias("_c"), F.coalesce(F.sum(F.when(m, F.col("_f"))), F.lit(0)).alias("_f"))
                for c, m in zip(names, mine, strict=True)
            ]
        ).alias("_found"),
    )
    return result_records(
        totals.select("_s", "_t", F.inline("_found")),
        check_name,
        Labels(),
        source_count=None if source is None else F.col("_s"),
        target_count=F.col("_t"),
        failed_count=F.col("_f"),
        column_name=F.col("_c"),
    )


def union_results(frames: list[DataFrame]) -> DataFrame:
    if not frames:
        raise ValueError("no result records to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_batch_id(results: DataFrame, batch_id: str) -> DataFrame:
    """Set ``batch_id`` on every result record."""
    return results.withColumn("batch_id", F.lit(batch_id).cast("string"))

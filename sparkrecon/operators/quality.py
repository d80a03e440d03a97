"""One-table checks: repeated keys, repeated values, missing values, patterns, ranges,
allowed values and repeated rows.

Every row-rule check (missing values, pattern, range, allowed values) is a boolean
``Column`` per checked column; all rules on a table go into a single ``agg`` with the
row count, so any number of rules costs one scan. Grouping checks use ``groupBy``,
whose partial (map-side) aggregation collapses a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.functions.names import column, fresh_name, resolve_all, split_list
from sparkrecon.functions.values import (
    LEADING_LETTER,
    as_text,
    fails_allowed,
    fails_pattern,
    fails_range,
    is_missing,
)
from sparkrecon.operators.results import CHECK_NAMES, CheckResult, Labels, result_records


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def rule_check(
    target: DataFrame,
    rules: Sequence[tuple[str, Column]],
    check_name: str,
    labels: Labels = Labels(),
    detail_column: str = "column_name",
) -> CheckResult:
    """Count rows failing each ``(column_name, failing_predicate)`` rule in one scan.

    Summary: one result record per rule (target_count = all rows, failed_count =
    failing rows). Details: each offending row with the name of the rule it failed
    (a row failing several rules appears once per rule).
    """
    if not rules:
        raise ValueError(f"{check_name}: no columns to check")
    n = fresh_name(target, "_rows")
    fails = [fresh_name(target, f"_failed_{i}") for i in range(len(rules))]
    counts = target.agg(
        F.count(F.lit(1)).alias(n),
        *[F.count_if(pred).alias(f) for (_, pred), f in zip(rules, fails)],
    )
    stacked = counts.select(
        F.col(n).alias("_target_count"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("_column_name"), F.col(f).alias("_failed"))
                    for (name, _), f in zip(rules, fails)
                ]
            )
        ),
    )
    summary = result_records(
        stacked,
        check_name,
        labels.one_table(),
        target_count=F.col("_target_count"),
        failed_count=F.col("_failed"),
        column_name=F.col("_column_name"),
    )
    label = detail_column if detail_column not in target.columns else fresh_name(target, detail_column)
    failed = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]), lambda x: x.isNotNull())
    details = target.select("*", F.explode(failed).alias(label))
    return CheckResult(summary, details)


def missing_values(
    target: DataFrame, columns: str | Iterable[str], labels: Labels = Labels(), match: str = "token"
) -> CheckResult:
    """Rows whose value is missing, per column (see ``is_missing`` for the two rules)."""
    cols = resolve_all(target, split_list(columns))
    rules = [(c, is_missing(column(c), _dtype(target, c), match)) for c in cols]
    return rule_check(target, rules, CHECK_NAMES["missing_values"], labels)


def pattern_check(
    target: DataFrame, columns: str | Iterable[str], pattern: str | None = None, labels: Labels = Labels()
) -> CheckResult:
    """Non-NULL values that do not match ``pattern`` (default: starts with an ASCII letter)."""
    cols = resolve_all(target, split_list(columns))
    rules = [(c, fails_pattern(column(c), pattern or LEADING_LETTER)) for c in cols]
    return rule_check(target, rules, CHECK_NAMES["pattern"], labels)


def range_check(
    target: DataFrame,
    columns: str | Iterable[str],
    low=None,
    high=None,
    labels: Labels = Labels(),
    check_name: str | None = None,
) -> CheckResult:
    """Non-NULL values outside the inclusive bounds ``low`` .. ``high``.

    Bounds are typed literals of each column's type; text bounds are parsed with
    ``try_cast``, so a bound that does not parse makes the check fail loudly.
    """
    cols = resolve_all(target, split_list(columns))
    rules = [(c, fails_range(column(c), _dtype(target, c), low, high)) for c in cols]
    return rule_check(target, rules, check_name or CHECK_NAMES["range"], labels)


def allowed_values_check(
    target: DataFrame, columns: str | Iterable[str], allowed: str | Iterable[str], labels: Labels = Labels()
) -> CheckResult:
    """Non-NULL values not exactly equal to one of ``allowed`` (case and blanks count).

    ``allowed`` may be control-table text such as ``'CA,NY, TX,FL'``; items are trimmed.
    """
    values = split_list(allowed)
    cols = resolve_all(target, split_list(columns))
    rules = [(c, fails_allowed(column(c), _dtype(target, c), values)) for c in cols]
    return rule_check(target, rules, CHECK_NAMES["allowed_values"], labels)


def duplicate_keys(target: DataFrame, keys: str | Iterable[str], labels: Labels = Labels()) -> CheckResult:
    """Key values occurring in more than one row; NULLs form one value.

    Details: the key columns and ``occurrences``. Summary failed_count is the number
    of repeated keys (not rows).
    """
    key_names = split_list(keys)
    cols = resolve_all(target, key_names)
    occ = "occurrences"
    grouped = target.groupBy(*[column(c) for c in cols]).agg(F.count(F.lit(1)).alias(occ))
    details = grouped.where(F.col(occ) > 1)
    totals = grouped.agg(F.sum(occ).alias("_n"), F.count_if(F.col(occ) > 1).alias("_f"))
    summary = result_records(
        totals,
        CHECK_NAMES["duplicate_keys"],
        labels.one_table(),
        target_count=F.coalesce(F.col("_n"), F.lit(0)),
        failed_count=F.col("_f"),
        column_name=",".join(key_names),
    )
    return CheckResult(summary, details)


def unique_columns(target: DataFrame, columns: str | Iterable[str], labels: Labels = Labels()) -> CheckResult:
    """For each column separately, values occurring in more than one row.

    One scan: each row is unpivoted into (column_name, value-as-text) pairs and grouped
    once. Details: ``column_name``, ``value``, ``occurrences``. Summary: one record per
    checked column, including columns with no repeats.
    """
    cols = resolve_all(target, split_list(columns))
    if not cols:
        raise ValueError("uniqueness check: no columns to check")
    pairs = target.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), as_text(column(c), _dtype(target, c)).alias("value"))
                    for c in cols
                ]
            )
        )
    )
    grouped = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    details = grouped.where(F.col("occurrences") > 1)
    is_col = [F.col("column_name") == F.lit(c) for c in cols]
    totals = grouped.agg(
        *[F.sum(F.when(m, F.col("occurrences"))).alias(f"_n{i}") for i, m in enumerate(is_col)],
        *[F.count_if(m & (F.col("occurrences") > 1)).alias(f"_f{i}") for i, m in enumerate(is_col)],
    )
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("_column_name"),
                        F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("_n"),
                        F.col(f"_f{i}").alias("_f"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    summary = result_records(
        stacked,
        CHECK_NAMES["unique_columns"],
        labels.one_table(),
        target_count=F.col("_n"),
        failed_count=F.col("_f"),
        column_name=F.col("_column_name"),
    )
    return CheckResult(summary, details)


def duplicate_rows(target: DataFrame, labels: Labels = Labels()) -> CheckResult:
    """Distinct row values occurring more than once (every column equal, NULL = NULL)."""
    occ = fresh_name(target, "occurrences")
    grouped = target.groupBy(*[column(c) for c in target.columns]).agg(F.count(F.lit(1)).alias(occ))
    details = grouped.where(F.col(occ) > 1)
    totals = grouped.agg(F.sum(occ).alias("_n"), F.count_if(F.col(occ) > 1).alias("_f"))
    summary = result_records(
        totals,
        "duplicate_rows",
        labels.one_table(),
        target_count=F.coalesce(F.col("_n"), F.lit(0)),
        failed_count=F.col("_f"),
    )
    return CheckResult(summary, details)

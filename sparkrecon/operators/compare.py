"""Two-table checks: counts, key presence, row and cell differences, schemas.

The core plan is *side counts*: tag each side's rows, union them, group by the
compared columns and count each side (``ns``, ``nt``). One hash exchange answers the
bag difference in both directions, partial aggregation collapses hot keys before the
shuffle, and NULL groups with NULL exactly as ``exceptAll`` does. The source surplus of
a value is ``max(ns - nt, 0)``, the target surplus its mirror.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import by_lower_name, column, split_list
from sparkrecon.functions.values import as_text, wider_number
from sparkrecon.operators.results import CHECK_NAMES, CheckResult, Labels, result_records

NS = "__ns"
NT = "__nt"


@dataclass
class Aligned:
    """Two sides whose columns carry the same compare names and comparable values."""

    source: DataFrame
    target: DataFrame
    names: list[str]


def align(
    source: DataFrame,
    target: DataFrame,
    columns: Iterable[str] | None = None,
    by: str = "name",
) -> Aligned:
    """Match columns of two sides and make their values comparable.

    ``by="name"`` matches lower-cased names; ``by="position"`` pairs columns in order
    and uses the source's lower-cased names. Two different number types are compared in
    a type that holds both, so 2 equals 2.0. Any other two types become text (numbers as
    plain digits), so '007' and 7 stay different whether ANSI mode is on or off. ``columns`` restricts the comparison to the named columns.
    """
    if by == "name":
        s_map, t_map = by_lower_name(source), by_lower_name(target)
        if columns is None:
            missing_t = [n for n in s_map if n not in t_map]
            missing_s = [n for n in t_map if n not in s_map]
            if missing_t or missing_s:
                raise ValueError(
                    f"columns cannot be aligned by name: only in source {missing_t}, only in target {missing_s}"
                )
            names = list(s_map)
        else:
            names = [c.strip().lower() for c in columns]
            absent = [n for n in names if n not in s_map or n not in t_map]
            if absent:
                raise ValueError(f"compared columns missing on a side: {absent}")
        pairs = [(n, s_map[n], t_map[n]) for n in names]
    elif by == "position":
        if len(source.columns) != len(target.columns):
            raise ValueError(
                f"columns cannot be aligned by position: {len(source.columns)} versus {len(target.columns)}"
            )
        pairs = [(s.lower(), s, t) for s, t in zip(source.columns, target.columns)]
        if columns is not None:
            wanted = {c.strip().lower() for c in columns}
            pairs = [p for p in pairs if p[0] in wanted]
    else:
        raise ValueError(f"unknown alignment {by!r}; use 'name' or 'position'")

    s_cols, t_cols = [], []
    for name, s, t in pairs:
        s_type, t_type = source.schema[s].dataType, target.schema[t].dataType
        if s_type == t_type:
            s_cols.append(column(s).alias(name))
            t_cols.append(column(t).alias(name))
        elif wider := wider_number(s_type, t_type):
            s_cols.append(column(s).cast(wider).alias(name))
            t_cols.append(column(t).cast(wider).alias(name))
        else:
            s_cols.append(as_text(column(s), s_type).alias(name))
            t_cols.append(as_text(column(t), t_type).alias(name))
    return Aligned(source.select(*s_cols), target.select(*t_cols), [p[0] for p in pairs])


def common_columns(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with only the columns that both have, by lower-cased name, and the names of all others."""
    s_map, t_map = by_lower_name(source), by_lower_name(target)
    s = source.select(*[column(c) for n, c in s_map.items() if n in t_map])
    t = target.select(*[column(c) for n, c in t_map.items() if n in s_map])
    return s, t, [n for n in s_map if n not in t_map] + [n for n in t_map if n not in s_map]


def side_counts(aligned: Aligned, names: Iterable[str] | None = None) -> DataFrame:
    """Distinct values of the named columns with their row counts on each side."""
    cols = list(names) if names is not None else aligned.names
    sel = [column(c) for c in cols]
    s = aligned.source.select(*sel, F.lit(1).alias(NS), F.lit(0).alias(NT))
    t = aligned.target.select(*sel, F.lit(0).alias(NS), F.lit(1).alias(NT))
    return s.unionByName(t).groupBy(*sel).agg(F.sum(NS).alias(NS), F.sum(NT).alias(NT))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one aggregate feeds several branches of a plan whose sub-plans
    Catalyst makes unequal (different pruning and pushed filters per branch), so the
    exchange could not be reused and the aggregate would be recomputed per branch.
    The checkpoint also cuts the lineage: a lost executor re-reads it instead of
    rescanning both inputs.
    """
    return df.checkpoint(eager=True)


def repeat_rows(df: DataFrame, times: Column, chunk: int = 1 << 16) -> DataFrame:
    """Each row repeated ``times`` times (a bigint; rows with 0 or NULL disappear).

    Copies are generated in two levels of at most ``chunk`` elements, so no array
    grows with the count and counts beyond 2**31 stay exact.
    """
    m = times.cast("bigint")
    step = F.lit(chunk).cast("bigint")
    blocks = df.withColumn("__m", m).where(F.col("__m") > 0).withColumn(
        "__block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__m") - 1) / step).cast("bigint")))
    )
    size = F.least(step, F.col("__m") - F.col("__block") * step)
    copies = blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return copies.drop("__m", "__block", "__copy")


def _key_label(keys: list[str]) -> str:
    return ",".join(keys)


def row_count(source: DataFrame, target: DataFrame, labels: Labels = Labels()) -> CheckResult:
    """Row counts of both sides; failed_count = source - target, signed."""
    s = source.select(F.lit(1).alias(NS), F.lit(0).alias(NT))
    t = target.select(F.lit(0).alias(NS), F.lit(1).alias(NT))
    totals = s.unionByName(t).agg(F.sum(NS).alias("_s"), F.sum(NT).alias("_t"))
    sc, tc = F.coalesce(F.col("_s"), F.lit(0)), F.coalesce(F.col("_t"), F.lit(0))
    summary = result_records(
        totals, CHECK_NAMES["row_count"], labels, source_count=sc, target_count=tc, failed_count=sc - tc
    )
    return CheckResult(summary, None)


def _surplus_summary(counts: DataFrame, check: str, labels: Labels, surplus: Column, column_name) -> DataFrame:
    totals = counts.agg(
        F.sum(NS).alias("_s"),
        F.sum(NT).alias("_t"),
        F.sum(surplus).alias("_f"),
    )
    return result_records(
        totals,
        check,
        labels,
        source_count=F.coalesce(F.col("_s"), F.lit(0)),
        target_count=F.coalesce(F.col("_t"), F.lit(0)),
        failed_count=F.coalesce(F.col("_f"), F.lit(0)),
        column_name=column_name,
    )


def key_presence(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    labels: Labels = Labels(),
    by: str = "name",
) -> tuple[CheckResult, CheckResult]:
    """Bag difference of key values in both directions, from one aggregate.

    Returns (only_in_source, only_in_target). Details: keys and ``surplus``; a key twice
    in the source and once in the target has surplus 1 (an anti join would miss it).
    """
    key_names = split_list(keys)
    al = align(source, target, key_names, by=by)
    counts = side_counts(al)
    cols = [column(c) for c in al.names]
    out = []
    for check, mine, other in (("only_in_source", NS, NT), ("only_in_target", NT, NS)):
        details = counts.where(F.col(mine) > F.col(other)).select(*cols, (F.col(mine) - F.col(other)).alias("surplus"))
        summary = _surplus_summary(
            counts, CHECK_NAMES[check], labels, F.greatest(F.col(mine) - F.col(other), F.lit(0)), _key_label(key_names)
        )
        out.append(CheckResult(summary, details))
    return out[0], out[1]


def key_summary(
    source: DataFrame, target: DataFrame, keys: str | Iterable[str], by: str = "name"
) -> DataFrame:
    """One row from one key aggregate: row counts of both sides, source and target key
    surplus, and the number of target key values occurring more than once.

    The count check, both key-presence checks and the target's duplicate-key check of
    a pair all read this row, so the pair costs one shuffle for all four.
    """
    al = align(source, target, split_list(keys), by=by)
    counts = side_counts(al)
    return counts.agg(
        F.coalesce(F.sum(NS), F.lit(0)).alias("source_count"),
        F.coalesce(F.sum(NT), F.lit(0)).alias("target_count"),
        F.coalesce(F.sum(F.greatest(F.col(NS) - F.col(NT), F.lit(0))), F.lit(0)).alias("only_in_source"),
        F.coalesce(F.sum(F.greatest(F.col(NT) - F.col(NS), F.lit(0))), F.lit(0)).alias("only_in_target"),
        F.count_if(F.col(NT) > 1).alias("duplicate_keys"),
    )


def only_in_source(source, target, keys, labels: Labels = Labels(), by: str = "name") -> CheckResult:
    return key_presence(source, target, keys, labels, by)[0]


def only_in_target(source, target, keys, labels: Labels = Labels(), by: str = "name") -> CheckResult:
    return key_presence(source, target, keys, labels, by)[1]


def row_diff(
    source: DataFrame,
    target: DataFrame,
    labels: Labels = Labels(),
    by: str = "name",
    column_name: str | None = None,
    aligned: Aligned | None = None,
) -> CheckResult:
    """Two-sided bag difference of whole rows; keys play no part.

    Details: the compared columns, ``side`` ('source' or 'target') and ``surplus``.
    failed_count sums the surplus of both sides, so one changed row counts 2.
    """
    al = aligned or align(source, target, by=by)
    counts = side_counts(al)
    diff = F.col(NS) - F.col(NT)
    details = counts.where(diff != 0).select(
        *[column(c) for c in al.names],
        F.when(diff > 0, F.lit("source")).otherwise(F.lit("target")).alias("side"),
        F.abs(diff).alias("surplus"),
    )
    summary = _surplus_summary(counts, CHECK_NAMES["row_diff"], labels, F.abs(diff), column_name)
    return CheckResult(summary, details)


def _failing_rows(al: Aligned, keys: list[str], on_both_sides: bool = False) -> DataFrame:
    """Distinct-row counts of every key that has a differing row.

    Rows with a NULL key part never fail, so they are filtered out before the side
    counts; the filter reaches the scans and shrinks the shuffle. ``on_both_sides`` leaves
    out keys that only one side has.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & column(k).isNotNull()
    counts = side_counts(Aligned(al.source.where(not_null), al.target.where(not_null), al.names))
    failing = F.max(F.col(NS) != F.col(NT))
    if on_both_sides:
        failing = failing & (F.max(NS) > 0) & (F.max(NT) > 0)
    per_key = counts.groupBy(*[column(k) for k in keys]).agg(failing.alias("__failing"))
    return counts.join(per_key.where("__failing").drop("__failing"), keys, "left_semi")


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """A column's value as text for cell reporting, one-to-one with typed equality.

    -0.0 is folded into 0.0 (they are equal as numbers); nested values use JSON.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return as_text(c, dtype)


def _value_counts(al: Aligned, keys: list[str]) -> DataFrame:
    """Per failing key and non-key column: each value with its row count on either side."""
    types = {f.name: f.dataType for f in al.source.schema.fields}
    cells = [
        F.struct(F.lit(c).alias("column_name"), cell_text(column(c), types[c]).alias("value"))
        for c in al.names
        if c not in keys
    ]
    none = F.array().cast("array<struct<column_name:string,value:string>>")
    key_cols = [column(k) for k in keys]
    rows = _failing_rows(al, keys, on_both_sides=True)
    return (
        rows.select(*key_cols, NS, NT, F.inline(F.array(*cells) if cells else none))
        .groupBy(*key_cols, "column_name", "value")
        .agg(F.sum(NS).alias(NS), F.sum(NT).alias(NT))
    )


def cell_diff(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    by: str = "name",
    ignore_nulls: bool = False,
    aligned: Aligned | None = None,
) -> DataFrame:
    """Differing non-key cells for keys whose rows differ.

    Failing keys are non-NULL keys of any row the row difference reports. Every source
    row of such a key is paired with every target row of it, and each non-key column
    whose values differ gives one row: keys, ``column_name``, ``source_value``,
    ``target_value``. NULL against a value differs unless ``ignore_nulls``.

    Plan: the distinct-row counts of the row difference, restricted to failing keys,
    are unpivoted to (key, column, value) with each side's row count and aggregated.
    A cell pair (key, column, a, b) occurs exactly S(a) x T(b) times, where S and T
    count the source and target rows of the key holding that value, so the two sides
    are joined on (key, column) only and the multiplicity is restored at the end. A hot
    key is spread over one join key per column, and its join partners are distinct
    values, not rows.
    """
    key_names = [k.lower() for k in split_list(keys)]
    al = aligned or align(source, target, by=by)
    per_value = materialize(_value_counts(al, key_names))
    src = per_value.where(F.col(NS) > 0).select(
        *[column(k) for k in key_names], "column_name", F.col("value").alias("source_value"), F.col(NS)
    )
    tgt = per_value.where(F.col(NT) > 0).select(
        *[column(k) for k in key_names], "column_name", F.col("value").alias("target_value"), F.col(NT)
    )
    pairs = src.join(tgt, key_names + ["column_name"], "inner")
    a, b = F.col("source_value"), F.col("target_value")
    differs = (a != b) if ignore_nulls else ~a.eqNullSafe(b)
    differing = pairs.where(F.coalesce(differs, F.lit(False))).select(
        *[column(k) for k in key_names],
        "column_name",
        "source_value",
        "target_value",
        (F.col(NS) * F.col(NT)).alias("__n"),
    )
    return repeat_rows(differing, F.col("__n")).drop("__n")


def cell_diff_summary(
    source: DataFrame, target: DataFrame, keys: str | Iterable[str], by: str = "name", aligned: Aligned | None = None
) -> DataFrame:
    """Per column: how many cells ``cell_diff`` lists, and for how many keys, without listing them.

    A key with S source and T target rows has S x T pairs in each column; those that agree on a
    value are S(v) x T(v), summed over the values both sides hold. So sums by value and by key
    give the count, and a key with very many rows costs no more than its distinct values.
    """
    key_names = [k.lower() for k in split_list(keys)]
    al = aligned or align(source, target, by=by)
    key_cols = [column(k) for k in key_names]
    per_key = (
        _value_counts(al, key_names)
        .groupBy(*key_cols, "column_name")
        .agg((F.sum(NS) * F.sum(NT) - F.sum(F.col(NS) * F.col(NT))).alias("__cells"))
    )
    return (
        per_key.where("__cells > 0")
        .groupBy("column_name")
        .agg(F.sum("__cells").alias("differing_cells"), F.count(F.lit(1)).alias("keys_affected"))
    )


def rows_for_failed_keys(
    source: DataFrame,
    target: DataFrame,
    keys: str | Iterable[str],
    by: str = "name",
    aligned: Aligned | None = None,
) -> DataFrame:
    """Every source and target row (as compared values) whose key is a failing key.

    Rows keep their repeats; a ``side`` column tells where each came from. NULL keys
    never fail, so their rows are not included. The distinct-row counts of the row
    difference already hold every row value with its count per side, so the failing
    keys' counts are checkpointed once and expanded back into rows; neither input is
    scanned a second time.
    """
    key_names = [k.lower() for k in split_list(keys)]
    al = aligned or align(source, target, by=by)
    rows = materialize(_failing_rows(al, key_names))
    cols = [column(c) for c in al.names]
    s = repeat_rows(rows.where(F.col(NS) > 0), F.col(NS)).select(*cols, F.lit("source").alias("side"))
    t = repeat_rows(rows.where(F.col(NT) > 0), F.col(NT)).select(*cols, F.lit("target").alias("side"))
    return s.unionByName(t)


def moved_records(
    source: DataFrame,
    target: DataFrame,
    key: str,
    by: str = "name",
    aligned: Aligned | None = None,
) -> DataFrame:
    """Pairs of unmatched rows equal in every column but the key, whose keys differ.

    Unmatched rows are the rows of the row difference. Output: distinct
    (``source_<key>``, ``target_<key>``) pairs; a NULL key differs from any value.
    The counts already hold each row value once, so the join meets no repeats.
    """
    k = key.strip().lower()
    al = aligned or align(source, target, by=by)
    counts = materialize(side_counts(al).where(F.col(NS) != F.col(NT)))
    others = [c for c in al.names if c != k]
    unmatched_s = counts.where(F.col(NS) > F.col(NT)).select(*[column(c) for c in al.names])
    unmatched_t = counts.where(F.col(NT) > F.col(NS)).select(*[column(c) for c in al.names])
    s_others = [column(c).alias(f"__o_{i}") for i, c in enumerate(others)]
    t_others = [column(c).alias(f"__p_{i}") for i, c in enumerate(others)]
    s = unmatched_s.select(column(k).alias("__sk"), *s_others)
    t = unmatched_t.select(column(k).alias("__tk"), *t_others)
    cond = [s[f"__o_{i}"].eqNullSafe(t[f"__p_{i}"]) for i in range(len(others))]
    joined = s.join(t, cond, "inner").where(~F.col("__sk").eqNullSafe(F.col("__tk")))
    return joined.select(F.col("__sk").alias(f"source_{k}"), F.col("__tk").alias(f"target_{k}")).distinct()


def counts_by_value(
    source: DataFrame, target: DataFrame, column_name: str, labels: Labels = Labels()
) -> DataFrame:
    """Row counts per value of one column on both sides (NULL is one group).

    One row per value on either side: the value, source_count, target_count,
    failed_count = source - target and status. The failed counts sum to the row-count
    difference.
    """
    al = align(source, target, [column_name])
    counts = side_counts(al)
    name = al.names[0]
    failed = F.col(NS) - F.col(NT)
    return counts.select(
        column(name),
        F.col(NS).alias("source_count"),
        F.col(NT).alias("target_count"),
        failed.alias("failed_count"),
        F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


# Spellings of type names and the short form Spark reports for them.
TYPE_ALIASES = {
    "integer": "int",
    "long": "bigint",
    "short": "smallint",
    "byte": "tinyint",
    "bool": "boolean",
    "real": "float",
    "decimal": "decimal(10,0)",
    "dec": "decimal(10,0)",
    "numeric": "decimal(10,0)",
    "text": "string",
    "varchar": "string",
}


def short_type(name: str) -> str:
    """Normalise a type name to Spark's short form ('integer' -> 'int')."""
    t = "".join(name.split()).lower()
    for long_name in ("decimal", "dec", "numeric"):
        if t.startswith(long_name + "("):
            return "decimal" + t[len(long_name):]
    return TYPE_ALIASES.get(t, t)


def compare_types(
    spark, left: dict[str, str], right: dict[str, str], left_label: str, right_label: str
) -> DataFrame:
    """Rows of (column_name, left type, right type, status) for two name->type maps."""
    names = sorted(set(left) | set(right))
    rows = []
    for n in names:
        a, b = left.get(n), right.get(n)
        rows.append((n, a, b, "PASS" if a is not None and a == b else "FAIL"))
    schema = f"column_name string, {left_label} string, {right_label} string, status string"
    return spark.createDataFrame(rows, schema)


def type_map(df: DataFrame) -> dict[str, str]:
    """Lower-cased column name -> Spark short type name."""
    return {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}


def schema_check(source: DataFrame, target: DataFrame, labels: Labels = Labels()) -> CheckResult:
    """Match columns by lower-cased name; a column fails when a side lacks it or the
    types differ. Order and nullability are ignored and no data is read. Counts in
    the summary are column counts.
    """
    spark = target.sparkSession
    s_types, t_types = type_map(source), type_map(target)
    details = compare_types(spark, s_types, t_types, "source_data_type", "target_data_type")
    failed = sum(
        1 for n in set(s_types) | set(t_types) if s_types.get(n) is None or s_types.get(n) != t_types.get(n)
    )
    one = spark.range(1)
    summary = result_records(
        one,
        CHECK_NAMES["schema"],
        labels,
        source_count=F.lit(len(s_types)),
        target_count=F.lit(len(t_types)),
        failed_count=F.lit(failed),
    )
    return CheckResult(summary, details)


def declared_type_map(declared: DataFrame, schema_name: str) -> dict[str, str]:
    """Lower-cased name -> short type of one declared schema (a small control table)."""
    rows = (
        declared.where(F.col("schema_name") == schema_name)
        .select("column_name", "data_type")
        .distinct()
        .collect()
    )
    return {r["column_name"].lower(): short_type(r["data_type"]) for r in rows}


def schema_against_declared(df: DataFrame, declared: DataFrame, schema_name: str) -> DataFrame:
    """Compare a dataset's actual columns and types with a declared schema."""
    return compare_types(
        df.sparkSession, declared_type_map(declared, schema_name), type_map(df), "declared_type", "actual_type"
    ).select("column_name", "declared_type", "actual_type", "status")


def as_struct_type(declared: DataFrame, schema_name: str, timestamp_type: str = "timestamp_ntz") -> T.StructType:
    """A ``StructType`` from a declared schema, in declared position order.

    Declared ``timestamp`` columns read as ``timestamp_type``; the contact data model
    stores wall-clock times without a zone, so the default keeps them that way.
    """
    rows = (
        declared.where(F.col("schema_name") == schema_name)
        .select("position", "column_name", "data_type", "nullable")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise KeyError(f"no declared schema named {schema_name!r}")
    fields = []
    for r in rows:
        t = short_type(r["data_type"])
        if t == "timestamp":
            t = timestamp_type
        fields.append(T.StructField(r["column_name"], T.DataType.fromDDL(t), bool(r["nullable"])))
    return T.StructType(fields)

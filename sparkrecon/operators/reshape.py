"""Row-preserving and row-multiplying reshapes: key filters, audit stamps, version
stacking and flattening of nested data.

All of them are narrow transformations (no shuffle) except the optional ``distinct``
of version stacking.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import column, resolve, resolve_all, split_list

AUDIT_COLUMNS = ("batch_date", "create_date", "update_date", "create_user", "update_user")


def require_keys(df: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Discard rows where any key column is NULL (empty text is kept)."""
    cond = F.lit(True)
    for c in resolve_all(df, split_list(keys)):
        cond = cond & column(c).isNotNull()
    return df.where(cond)


def _timestamp_ntz(value) -> Column:
    if value is None:
        return F.localtimestamp()
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast(T.TimestampNTZType())


def audit_columns(
    df: DataFrame,
    batch_id: str,
    load_time: str | dt.datetime | None = None,
    user: str | None = None,
    update_time: str | dt.datetime | None = None,
) -> DataFrame:
    """Stamp every row with batch_date, create_date, update_date, create_user, update_user.

    Values are literals, so every row of a run gets the same stamp however long the job
    runs; with no ``load_time`` the query's own start time is used (also one value).
    Existing columns with these names (ignoring case) are replaced, not duplicated.
    """
    created = _timestamp_ntz(load_time)
    updated = created if update_time is None else _timestamp_ntz(update_time)
    keep = [column(c) for c in df.columns if c.lower() not in AUDIT_COLUMNS]
    return df.select(
        *keep,
        F.lit(batch_id).cast("string").alias("batch_date"),
        created.alias("create_date"),
        updated.alias("update_date"),
        F.lit(user).cast("string").alias("create_user"),
        F.lit(user).cast("string").alias("update_user"),
    )


def stack_versions(
    df: DataFrame,
    columns: Sequence[str],
    current_to_previous: dict[str, str],
    indicator: str = "current_ind",
    distinct: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Turn each row into a current-version row ('Y') and a previous-version row ('N').

    ``columns`` are the output columns in order; for the previous row each column named
    in ``current_to_previous`` takes the value of its previous-version column (cast to
    the current column's type). The previous row is made even when all its previous
    values are NULL. ``carry`` columns repeat on both rows. With ``distinct`` rows equal
    in all output columns (NULL equal to NULL) are kept once. One scan, one generator.
    """
    names = resolve_all(df, columns)
    prev = {resolve(df, k): resolve(df, v) for k, v in current_to_previous.items()}
    carried = resolve_all(df, carry)
    types = {f.name: f.dataType for f in df.schema.fields}

    def version(flag: str, use_prev: bool) -> Column:
        fields = []
        for c in names:
            if use_prev and c in prev:
                fields.append(column(prev[c]).cast(types[c]).alias(c))
            else:
                fields.append(column(c).alias(c))
        fields.append(F.lit(flag).alias(indicator))
        fields.extend(column(c).alias(c) for c in carried)
        return F.struct(*fields)

    out = df.select(F.inline(F.array(version("Y", False), version("N", True))))
    if distinct:
        out = out.distinct()
    return out


# ---------------------------------------------------------------------------------
# Flattening nested data


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace one struct column by its fields, appended after the other columns.

    Fields take their bare names; a field whose name is already used (ignoring case)
    becomes ``<struct>_<field>``. A NULL struct gives NULL fields.
    """
    name = resolve(df, struct_column)
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"column {name!r} is {dtype.simpleString()}, not a struct")
    others = [c for c in df.columns if c != name]
    taken = Counter(c.lower() for c in others)
    taken.update(f.name.lower() for f in dtype.fields)
    fields = []
    for f in dtype.fields:
        alias = f.name if taken[f.name.lower()] == 1 else f"{name}_{f.name}"
        fields.append(column(name).getField(f.name).alias(alias))
    return df.select(*[column(c) for c in others], *fields)


def flatten_array(df: DataFrame, array_column: str) -> DataFrame:
    """One row per element of an array column, in place; a NULL or empty array keeps
    one row with NULL."""
    name = resolve(df, array_column)
    if not isinstance(df.schema[name].dataType, T.ArrayType):
        raise TypeError(f"column {name!r} is not an array")
    return df.select(*[F.explode_outer(column(c)).alias(c) if c == name else column(c) for c in df.columns])


def _leaf_paths(dtype: T.DataType, path: tuple[str, ...]) -> list[tuple[str, ...]]:
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out.extend(_leaf_paths(f.dataType, path + (f.name,)))
        return out
    if isinstance(dtype, T.ArrayType):
        return _leaf_paths(dtype.elementType, path)
    return [path]


def leaf_names(schema: T.StructType) -> dict[tuple[str, ...], str]:
    """Final column name of every leaf after a complete flatten.

    A leaf takes its bare name (the last field name, or the list's own name for a list
    of scalars). When two leaves would share a bare name, each takes
    ``<parent>_<name>`` instead.
    """
    paths = []
    for f in schema.fields:
        paths.extend(_leaf_paths(f.dataType, (f.name,)))
    counts = Counter(p[-1].lower() for p in paths)
    out = {}
    for p in paths:
        out[p] = p[-1] if counts[p[-1].lower()] == 1 or len(p) == 1 else f"{p[-2]}_{p[-1]}"
    return out


def flatten_nested(df: DataFrame) -> DataFrame:
    """Flatten structs and arrays repeatedly until every column is scalar.

    Structs are replaced in place by their fields; arrays give one row per element
    (``explode_outer``: a NULL or empty array keeps one NULL row). Sibling arrays
    multiply rows. Column order follows a depth-first walk of the schema; names follow
    ``leaf_names``. Maps are left as they are.
    """
    final = leaf_names(df.schema)
    # Working columns carry positional temp names mapped to their schema paths.
    current: list[tuple[str, tuple[str, ...]]] = []
    cols = []
    for i, f in enumerate(df.schema.fields):
        tmp = f"__f{i}"
        current.append((tmp, (f.name,)))
        cols.append(column(f.name).alias(tmp))
    out = df.select(*cols)
    counter = len(current)
    while True:
        types = {f.name: f.dataType for f in out.schema.fields}
        if not any(isinstance(types[t], (T.StructType, T.ArrayType)) for t, _ in current):
            break
        # Expand every struct in place.
        expanded, sel = [], []
        for tmp, path in current:
            dtype = types[tmp]
            if isinstance(dtype, T.StructType):
                for f in dtype.fields:
                    new = f"__f{counter}"
                    counter += 1
                    expanded.append((new, path + (f.name,)))
                    sel.append(F.col(tmp).getField(f.name).alias(new))
            else:
                expanded.append((tmp, path))
                sel.append(F.col(tmp))
        current = expanded
        out = out.select(*sel)
        types = {f.name: f.dataType for f in out.schema.fields}
        # Explode the first array (one generator per projection).
        arrays = [t for t, _ in current if isinstance(types[t], T.ArrayType)]
        if arrays:
            first = arrays[0]
            out = out.select(*[F.explode_outer(F.col(t)).alias(t) if t == first else F.col(t) for t, _ in current])
    return out.select(*[F.col(tmp).alias(final.get(path, "_".join(path))) for tmp, path in current])

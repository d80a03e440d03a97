"""Column-name helpers: quoting, case-insensitive lookup and comma-list parsing.

Control tables name columns loosely ("surname, given_name,city"), in any case, and
sometimes name columns that do not exist. These helpers turn such text into exact
column references without ever building SQL strings by concatenation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that a control table uses for "no value".
NO_VALUE = "NOT APPL"


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, dots, '#' and '-' are safe."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A column reference that treats the whole name literally."""
    return F.col(quote(name))


def split_list(text: str | Iterable[str] | None) -> list[str]:
    """Split comma-separated text into trimmed, non-empty items.

    ``None`` and the control-table marker ``NOT APPL`` mean an empty list. A list or
    tuple is accepted as already split (items are still trimmed).
    """
    if text is None:
        return []
    items = text.split(",") if isinstance(text, str) else list(text)
    out = [str(i).strip() for i in items]
    out = [i for i in out if i]
    if out == [NO_VALUE]:
        return []
    return out


def no_value(text: str | None) -> str | None:
    """Map the control-table marker ``NOT APPL`` (and blank text) to ``None``."""
    if text is None:
        return None
    if text.strip() in ("", NO_VALUE):
        return None
    return text


def by_lower_name(df: DataFrame) -> dict[str, str]:
    """Map each lower-cased column name to the actual name."""
    out: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in out:
            raise ValueError(f"columns {out[key]!r} and {name!r} differ only in case")
        out[key] = name
    return out


def resolve(df: DataFrame, name: str) -> str:
    """Actual name of the column matching ``name`` ignoring case; KeyError if absent."""
    lookup = by_lower_name(df)
    try:
        return lookup[name.strip().lower()]
    except KeyError:
        raise KeyError(f"no column {name!r}; available: {df.columns}") from None


def resolve_all(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [resolve(df, n) for n in names]


def drop_columns(df: DataFrame, names: str | Iterable[str] | None) -> DataFrame:
    """Drop the listed columns, matching names ignoring case and surrounding blanks.

    Unknown names are ignored. Remaining columns keep their names, types and order.
    """
    wanted = {n.lower() for n in split_list(names)}
    if not wanted:
        return df
    return df.select(*[column(c) for c in df.columns if c.lower() not in wanted])


def fresh_name(df_or_names: DataFrame | Iterable[str], stem: str) -> str:
    """A column name not used by ``df`` (for temporary columns)."""
    taken = {c.lower() for c in (df_or_names.columns if isinstance(df_or_names, DataFrame) else df_or_names)}
    name, i = stem, 0
    while name.lower() in taken:
        i += 1
        name = f"{stem}_{i}"
    return name

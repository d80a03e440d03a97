"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from importlib import resources
from pathlib import Path

import duckdb


def sql_text(name: str) -> str:
    return resources.files("sparkrecon.plans.duckdb").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(df, data_dir: str, sql: str, check_columns: bool = True) -> None:
    cols, expected = duck_rows(data_dir, sql)
    actual = df.collect()
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )

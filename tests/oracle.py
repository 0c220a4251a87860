"""Compare a Spark report with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from premium_recon.sources.tables import TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in row) for row in df.collect()]


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Multiset comparison of a Spark result and the reference SQL result."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return False, (
        f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
        f"{sum((s - d).values())} only in spark e.g. {only_s}; {sum((d - s).values())} only in sql e.g. {only_d}"
    )

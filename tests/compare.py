"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

VIEWS = ("raw_messages", "pagecount_lines", "tree_lines", "cell_store", "lang_profiles")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [c for c in rel.columns], rel.fetchall()


def norm(value, json_cols=False):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, str) and json_cols:
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return value
    if isinstance(value, bool):
        return value
    return value


def rows_of(rows, columns, json_columns=()):
    out = []
    for r in rows:
        out.append(tuple(norm(v, c in json_columns) for v, c in zip(r, columns)))
    return Counter(out)


def assert_same(spark_df, tables_dir, sql, json_columns=()):
    columns = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], columns, json_columns)
    dcols, drows = duck(tables_dir, sql)
    assert [c.strip('"') for c in dcols] == columns, (dcols, columns)
    want = rows_of(drows, columns, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")

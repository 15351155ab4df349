"""Shared helpers: DuckDB views over a table folder and order-free comparison."""

import glob
import os

import duckdb
from pyspark.sql import Row


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"create view {os.path.basename(f)[:-8]} as select * from read_parquet('{f}')")
    return con.sql(sql).fetchall()


def plain(v):
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def as_multiset(rows):
    return sorted((plain(tuple(r)) for r in rows), key=repr)

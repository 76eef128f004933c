"""Data folders and result normalisation shared by the tests."""

import datetime as dt
import decimal
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.01")
SF_TINY = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")
TABLES = ("action_lines", "profile_lines", "small_files", "packed_files", "archive_manifest")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return normalize(df.collect())


def sql_rows(con, sql):
    return normalize(con.execute(sql).fetchall())

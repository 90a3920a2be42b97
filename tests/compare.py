"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerlens.sources.schemas import RAW_SCHEMAS


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 10**15 else int(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=_key)


def _split(row):
    exact = tuple(None if isinstance(v, float) else v for v in row)
    return exact


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal).

    Rows are matched as multisets; floating-point values compare with a small
    relative tolerance, everything else exactly.
    """
    cols = spark_df.columns
    left = normalized_rows([r.asDict(recursive=False) for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    dcols = rel.columns
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return [f"columns differ: spark={cols} duckdb={dcols}"]
    right = normalized_rows([dict(zip(cols, r)) for r in rel.fetchall()], cols)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} duckdb={len(right)}")
    left = sorted(left, key=lambda r: _key(_split(r)) + _key(r))
    right = sorted(right, key=lambda r: _key(_split(r)) + _key(r))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    for a, b in bad[:max_report]:
        problems.append(f"spark {a} != duckdb {b}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems

"""Reference SQL for DuckDB, used to test the Spark queries independently.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the shared
``sql/cleaned_tables.sql`` prelude rebuilds the cleaned and scored tables from
the raw tables with plain SQL, so the reference never reuses Spark code.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PRELUDE = "cleaned_tables.sql"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def with_prelude(body: str) -> str:
    """A complete statement: the shared prelude followed by a final SELECT."""
    prelude = _read(PRELUDE)
    return f"{prelude.rstrip()}\n{body.strip().rstrip(';')}"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement over the raw tables."""
    if not os.path.isdir(SQL_DIR):
        return {}
    prelude = _read(PRELUDE) if os.path.exists(os.path.join(SQL_DIR, PRELUDE)) else ""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if not fname.endswith(".sql") or fname == PRELUDE:
            continue
        body = _read(fname).strip().rstrip(";")
        out[fname[:-4]] = f"{prelude.rstrip().rstrip(',')}\n{body}" if body.lower().startswith("select") and prelude else body
    return out

"""Comparison of a Spark result with a DuckDB statement of the expected result over the same tables.

The Spark result is written to Parquet and both sides are compared inside DuckDB
(multiset difference after rounding doubles), so large results compare quickly.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(data_dir: str, sql: str):
    return connect(data_dir).execute(sql).fetchdf()


def _close(a, b, tol):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, tol: float = 1e-5) -> None:
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "got")
    spark_df.write.parquet(out)
    con = connect(data_dir)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW ref AS {sql}")
    gcols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    rdesc = con.execute("DESCRIBE ref").fetchall()
    rcols = [r[0] for r in rdesc]
    assert gcols == rcols, (gcols, rcols)
    types = {r[0]: r[1] for r in rdesc}

    def proj(view):
        cols = []
        for c in rcols:
            if types[c] in ("DOUBLE", "FLOAT") or types[c].startswith("DECIMAL"):
                cols.append(f'round(CAST("{c}" AS DOUBLE), {digits}) AS "{c}"')
            else:
                cols.append(f'"{c}"')
        return f"SELECT {', '.join(cols)} FROM {view}"

    ng = con.execute("SELECT count(*) FROM got").fetchone()[0]
    nr = con.execute("SELECT count(*) FROM ref").fetchone()[0]
    assert ng == nr, f"{ng} rows against {nr}"
    only_got = con.execute(f"{proj('got')} EXCEPT ALL {proj('ref')}").fetchall()
    only_ref = con.execute(f"{proj('ref')} EXCEPT ALL {proj('got')}").fetchall()
    if not only_got and not only_ref:
        return
    # Rounding can split values that differ by noise; pair the leftovers with a tolerance.
    assert len(only_got) == len(only_ref) and len(only_got) < 5000, (only_got[:3], only_ref[:3])
    left = list(only_ref)
    for row in only_got:
        for i, cand in enumerate(left):
            if all(_close(a, b, tol) for a, b in zip(row, cand)):
                left.pop(i)
                break
        else:
            raise AssertionError(f"no expected row matches {row}; leftovers {left[:3]}")

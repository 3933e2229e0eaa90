"""Where the test tables are, and a comparison of a result with a DuckDB statement."""

from __future__ import annotations

import math
import os


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')"
            )
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, sql: str, tables_dir: str, rel_tol: float = 1e-9) -> None:
    """The Spark result and the DuckDB statement give the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)

"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tolist"):
        v = v.tolist()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "year") and hasattr(b, "year"):
        ta, tb = pd.Timestamp(a), pd.Timestamp(b)
        ta = ta.tz_localize(None) if ta.tzinfo else ta
        tb = tb.tz_localize(None) if tb.tzinfo else tb
        return ta == tb
    return a == b


def assert_same(spark_df, folder, sql, key=None, rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key is None:
        key = [c for c in cols if not any(isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not
                                          isinstance(v, (int, float)) for v in got[c].head(50))]
    got = got.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    want = want.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    for i in range(len(got)):
        for c in cols:
            assert _close(got.at[i, c], want.at[i, c], rel, abs_), (i, c, got.iloc[i].to_dict(), want.iloc[i].to_dict())

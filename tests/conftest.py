import os
import tempfile

import duckdb
import pandas as pd
import pytest

from logtide.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="logtide-tests-")
    s = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
    })
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return con


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    """Comparable form: UTC-naive timestamps, plain objects, sorted rows."""
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: float(v) if hasattr(v, "as_tuple") else v)
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, i, x, y)
                if x is not None:
                    assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)

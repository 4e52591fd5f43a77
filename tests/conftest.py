import os
import tempfile

import duckdb
import pytest

from shopper_analytics.session import build_session

TABLES = ["user_log", "user_info", "train_pairs", "test_pairs", "raw_lines"]


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="shopper-analytics-tests",
        master="local[*]",
        spark__sql__shuffle__partitions="8",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def commit(folder: str, *batches: int) -> str:
    """A checkpoint folder, as a stream leaves it, that marks the batches as finished."""
    checkpoint = os.path.join(folder, "checkpoint")
    os.makedirs(os.path.join(checkpoint, "commits"), exist_ok=True)
    for batch in batches:
        with open(os.path.join(checkpoint, "commits", str(batch)), "w") as fh:
            fh.write('v1\n{"nextBatchWatermarkMs":0}')
    return checkpoint


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, (list, tuple)):
                v = tuple(round(x, 9) if isinstance(x, float) else x for x in v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda row: tuple((x is None, str(type(x)), x if x is not None else 0) for x in row))


def assert_same_rows(df, con, sql):
    """The DataFrame and the SQL give the same multiset of rows and the same column names."""
    got = normalise([tuple(r) for r in df.collect()])
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = normalise(result.fetchall())
    assert df.columns == names
    assert got == expected

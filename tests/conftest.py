import math
import os
import tempfile

import duckdb
import pytest

from hourglass.session import build_session

TABLES = ["sensor_messages", "sensor_roster", "type_bands", "hourly_stats_base", "cluster_snapshots", "text_lines"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("hourglass-tests", master="local[4]",
                      **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    return duck_over(sf01)


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
    return v


def _is_float(v):
    return isinstance(v, float)


def rows_match(spark_rows, duck_rows, key_len=None, rel=1e-9, abs_tol=1e-9):
    """Compare two row multisets: non-float columns exactly, float columns with tolerance.

    Rows are grouped by their non-float values; within a group the float
    parts are compared after sorting.  ``key_len`` is accepted for
    readability of call sites and not otherwise needed.
    """
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_rows]
    duck_rows = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not spark_rows:
        return
    width = len(spark_rows[0])
    floaty = [any(_is_float(r[i]) for r in spark_rows + duck_rows) for i in range(width)]

    def split(r):
        return (tuple(v for v, f in zip(r, floaty) if not f), tuple(v for v, f in zip(r, floaty) if f))

    def grouped(rows):
        out = {}
        for r in rows:
            k, fl = split(r)
            out.setdefault(k, []).append(fl)
        return out

    a, b = grouped(spark_rows), grouped(duck_rows)
    assert a.keys() == b.keys(), list(set(a) ^ set(b))[:5]
    for k in a:
        def order(fl):
            return tuple((v is None, 0.0 if v is None or math.isnan(v) else round(v, 6), v is not None and math.isnan(v))
                         for v in fl)
        ra, rb = sorted(a[k], key=order), sorted(b[k], key=order)
        assert len(ra) == len(rb), k
        for x, y in zip(ra, rb):
            for u, w in zip(x, y):
                if u is None or w is None:
                    assert u is None and w is None, (k, x, y)
                elif math.isnan(u) or math.isnan(w):
                    assert math.isnan(u) and math.isnan(w), (k, x, y)
                else:
                    assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), (k, x, y)

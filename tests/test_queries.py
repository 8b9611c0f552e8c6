"""Every job that has a SQL statement of its result returns the same rows as DuckDB running it."""

import importlib
import math
import os
import pkgutil

import duckdb
import pytest

import netgauge.plans

TABLES = ("capture_log", "flow_catalog", "delay_history", "jitter_history", "keyed_writes", "link_capacity")


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(netgauge.plans.__path__):
        module = importlib.import_module(f"netgauge.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and fn.__module__ == module.__name__:
                    found.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return found


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", _jobs_with_sql())
def test_job_matches_its_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    cur = duck.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert _rows(df.collect()) == _rows(cur.fetchall())


def test_every_job_has_been_found():
    assert len(_jobs_with_sql()) >= 60

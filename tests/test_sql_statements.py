"""Every job that has a ``<NAME>_SQL`` statement must return what it states.

The statements run in DuckDB over the same Parquet tables, so each one is an
independent second implementation of its job.
"""

import importlib
import pkgutil

import pytest

import litgraph.plans
from compare import assert_same

from conftest import data_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(litgraph.plans.__path__):
        mod = importlib.import_module(f"litgraph.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{info.name}.{attr[:-4].lower()}", fn,
                                getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)

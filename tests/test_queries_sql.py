"""Each table query equals its SQL statement (DuckDB over the same Parquet tables)."""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["calls", "usage", "interests", "subscribers", "mobility", "segments", "warehouse"]
# Queries whose result has more than one right form are checked in their own tests.
NOT_UNIQUE = {"user_interest"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"cellpulse.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if name in NOT_UNIQUE or not hasattr(mod, name):
                    continue
                out.append((m, name))
    return out


@pytest.mark.parametrize("module,name", _pairs())
def test_query_equals_sql(spark, odd, module, name):
    mod = importlib.import_module(f"cellpulse.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd), odd, getattr(mod, f"{name.upper()}_SQL"))

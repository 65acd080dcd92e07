"""Every report that has reference SQL must match it on the regular tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.oracle import assert_same

MODULES = ["bazaar.plans.star", "bazaar.plans.commerce", "bazaar.plans.activity", "bazaar.plans.customers",
           "bazaar.plans.catalog", "bazaar.plans.quality", "bazaar.plans.exchange",
           "bazaar.plans.fulfilment", "bazaar.plans.discovery", "bazaar.plans.privacy",
           "bazaar.plans.behaviour", "bazaar.plans.forecast"]


def _cases():
    cases = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    cases.append(pytest.param(fn, value, id=fn.__name__))
    return cases


CASES = _cases()

# Reports whose answer is empty on every shipped table set; tests/test_made_rows.py
# has rows for them.
EMPTY_ON_SHIPPED_TABLES = {"purchases_without_lines"}


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_on_regular_tables(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql,
                require_rows=fn.__name__ not in EMPTY_ON_SHIPPED_TABLES)


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_on_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql,
                require_rows=fn.__name__ not in EMPTY_ON_SHIPPED_TABLES)

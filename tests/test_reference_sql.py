"""Every query that has reference SQL returns exactly the rows of that SQL on
the sf0.01 tables and on the small table set with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerloom.operators.reference_sql import available, reference_sql
from ledgerloom.plans import catalog
from tests.compare import assert_same_rows, duck_connection

CASES = [name for name in available() if name in catalog.JOBS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    job = catalog.JOBS[name]
    assert_same_rows(job(spark, path), reference_sql(name, **catalog.parameters(name)), con)

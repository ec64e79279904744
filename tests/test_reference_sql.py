"""Every metric that has reference SQL returns exactly the rows DuckDB computes.

The statements live beside the operators (``learnlytics/operators/sql``) and
state each metric over views named like the raw tables. Comparison is of the
multiset of rows, with doubles rounded to six places.
"""

from __future__ import annotations

import os

import pytest

from learnlytics.operators.sql import available, reference_sql
from learnlytics.plans import jobs

from compare import diff, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small_lake(spark, data_dir, name):
    lake = f"{data_dir}/sf0.001"
    result = getattr(jobs, name)(spark, lake)
    problem = diff(result, duck(lake), reference_sql(name))
    assert problem == "", problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_lake(spark, data_dir, name):
    lake = f"{data_dir}/odd"
    if not os.path.isdir(lake):
        pytest.skip("no odd lake next to the scale-factor lakes")
    result = getattr(jobs, name)(spark, lake)
    problem = diff(result, duck(lake), reference_sql(name))
    assert problem == "", problem

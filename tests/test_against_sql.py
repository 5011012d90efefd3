"""Every analysis with a SQL statement gives the same rows as DuckDB running that statement."""

import os

import pytest

from aidstats import jobs
from aidstats.plans import reference_sql_names
from oracle import differences, duckdb_result

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    diff = differences(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, name))
    assert not diff, "\n".join(diff)

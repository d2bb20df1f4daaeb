"""Every query with a SQL statement of its result returns the same rows as that SQL."""

import os

import pytest

from formlake import jobs
from formlake.oracle import ORACLE_SQL
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, name, sf):
    tables_dir = os.path.join(data_root, sf)
    df = getattr(jobs, name)(spark, tables_dir)
    con = duck(tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, ORACLE_SQL[name], df.columns), name)

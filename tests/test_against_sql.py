"""The queries that have a plain SQL statement give the same rows as DuckDB does."""

from importlib.resources import files

import duckdb
import pytest

from tallyhouse.cli import named_queries
from tallyhouse.plans import sql
from tests.helpers import assert_rows_equal

SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_its_sql(run, data, name):
    query = named_queries()[name]
    with duckdb.connect() as database:
        for table in (
            "events_raw",
            "fx_lines",
            "wh_orders",
            "wh_payments",
            "wh_refunds",
        ):
            database.read_parquet(f"{data.path}/{table}.parquet").create_view(table)
        assert_rows_equal(run(query), database.sql(sql.duckdb_sql(name)).fetchall())

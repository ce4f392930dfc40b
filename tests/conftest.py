import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.plain import ReferenceDataset

pytest.register_assert_rewrite("tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the named queries on this folder instead of the tests' own tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, data_root, tmp_path_factory):
    """Return the smallest dataset with edge-case rows added. The orders fact table is deduplicated by order id."""
    if tables_dir := request.config.getoption("--tables"):
        return ReferenceDataset(data_root / tables_dir)
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in generate_edge_case_tables().items():
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        rows = base_table.to_pylist() + rows
        if name == "wh_orders":
            rows = list({row["order_id"]: row for row in rows}.values())
        pq.write_table(
            pa.Table.from_pylist(rows, base_table.schema), folder / f"{name}.parquet"
        )
    return ReferenceDataset(folder)


@pytest.fixture(scope="session")
def run(spark, data):
    """Run a named query on the test tables."""
    return lambda query: query(spark, data.path)

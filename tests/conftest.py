import os

import duckdb
import pytest

from shelfwise.session import local_session
from shelfwise.sources.tables import PLANNING_TABLES, table_path


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="shelfwise-tests")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PLANNING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    yield con
    con.close()

import os

import pytest

from filewharf.session import SHARED_FOLDER_SETTING, build_session
from tests.support.awkward import generate_edge_case_rows
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            # A zone with a half-hour UTC offset and daylight saving exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write small synthetic tables of edge cases: nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes the given rows as tables, leaves the rest empty and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )

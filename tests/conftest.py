import os

import pytest

from staffscope.session import build_session
from tests.awkward_tables import write_edge_case_tables

# Test overrides applied on top of the project's default Spark settings.
LOCAL_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
}


def get_sample_data_dir(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", LOCAL_SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)

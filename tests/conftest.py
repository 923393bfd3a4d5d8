import os

import pytest

from chartpulse.session import build_session, session_settings
from chartpulse.sources.catalog import Catalog
from tests.awkward_data import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, two_batch_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture
def small_batches(spark, awkward_dir):
    with session_settings(spark, two_batch_settings(spark, awkward_dir)):
        yield


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "tables"))


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize over the datasets. Edge-case data uses cluster-like plans and small batches."""
    if request.param == "awkward_dir":
        request.getfixturevalue("cluster_like")
        request.getfixturevalue("small_batches")
    return request.getfixturevalue(request.param)

import os
import tempfile

import pytest

from cepflow.session import local_session

PROJECT_TABLES = ["street_records", "locality_records", "neighbourhood_records",
                  "extract_files", "postal_archives", "storage_listing", "cep_lookups"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="cepflow-tests",
                            **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="cepflow-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="cepflow-test-")

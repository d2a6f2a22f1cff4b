import pytest

from tests import made_up
from tests.support import data_folder, start_session
from velotally.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of synthetic source tables covering edge cases that the schemas allow."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_source_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path / "tables"))

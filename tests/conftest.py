import pytest

from regweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="regweave-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.compare import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.compare import data_dir
    return data_dir("odd")

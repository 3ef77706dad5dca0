import pytest

from pyrolink import session


@pytest.fixture(scope="session", autouse=True)
def _prepared(spark):
    session.prepare(spark)

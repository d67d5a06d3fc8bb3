import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"shuffle.partitions": 3}):
        yield

import pytest

from dimweave.session import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Limit shuffle partitions; on these tiny tables, more would only add Python task overhead."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield

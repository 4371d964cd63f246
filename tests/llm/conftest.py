import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")

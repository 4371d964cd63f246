import os
from pathlib import Path

import pytest

from slabhouse.session import build_session
from slabhouse.warehouse import Warehouse
from tests.support import SourceBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Vienna",
    }
    return build_session("slabhouse-tests", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def source(spark, tmp_path):
    return SourceBuilder.empty(spark, tmp_path / "source")

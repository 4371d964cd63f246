"""Tests for the database extract job, with the JDBC reader mocked using Spark SQL."""

from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from slabhouse.cli import main
from slabhouse.sources.database import Database
from slabhouse.sources.tables import SourceTables
from tests.support import day, create_df, collect_sorted_rows

# The JDBC URL and credentials are dummy values.
SETTINGS = """
url = "jdbc:example://plant"
connections = 4

[properties]
user = "reader"
password = "$PLANT_PASSWORD"

[statements]
materials = "SELECT no, label FROM article"
products = "SELECT no, label, 'coil' AS sort, price, DATE '2025-04-30' AS today FROM article"
stock_entries = "SELECT no, 1 AS a, 2 AS b, 3 AS c, NULL AS d FROM article WHERE no < 0"
"""


@pytest.fixture
def reads(spark):
    def fake_jdbc(_reader, _url, relation, *_partition_args, properties):
        return spark.sql(f"SELECT * FROM {relation}")

    create_df(
        spark,
        "no int, label string, price double",
        [(3, "Band", 9.5), (40, None, None)],
    ).createTempView("article")
    with mock.patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=fake_jdbc
    ) as mock_jdbc:
        yield mock_jdbc.call_args_list
    spark.catalog.dropTempView("article")


def test_extract_partitions_reads_by_id_and_applies_declared_schemas(
    spark, reads, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("PLANT_PASSWORD", "made-up")
    (tmp_path / "plant.toml").write_text(SETTINGS)
    source = SourceTables(spark, str(tmp_path / "source"))

    assert (
        main(
            [
                "extract-tables",
                "--database",
                str(tmp_path / "plant.toml"),
                "--source",
                source.folder,
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.splitlines() == [
        "products rows: 2",
        "stock_entries rows: 0",
        "materials failed: The statement for materials must select material_id, material_name, unit, extract_date",
    ]
    assert collect_sorted_rows(source["products"]) == [
        (3, "Band", "coil", Decimal("9.50"), day("2025-04-30")),
        (40, None, "coil", None, day("2025-04-30")),
    ]
    assert [call.args[3:] for call in reads if call.args[3:]] == [
        ("no", 3, 41, 4),
        ("no", 0, 1, 4),
    ]
    assert {call.kwargs["properties"]["password"] for call in reads} == {"made-up"}


def test_database_rejects_unknown_table_and_hides_credentials_in_repr():
    with pytest.raises(ValueError, match="no source tables: machine"):
        Database("jdbc:example://plant", {"machine": "SELECT 1"})
    assert "made-up" not in repr(
        Database("jdbc:example://plant", {}, {"password": "made-up"})
    )

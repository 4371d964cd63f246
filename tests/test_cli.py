import numpy as np
import pytest

from slabhouse.cli import main
from slabhouse.queries.catalog import QUERIES
from slabhouse.warehouse import FEED_NEWS, NEWS
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    day,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    make_power_body,
    price_lines,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command, *args, status=0):
        assert (
            main([command, "--warehouse", warehouse.folder.path, *map(str, args)])
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_price_forecast_pipeline_end_to_end(spark, run, tmp_path):
    prices = 8 + np.sin(np.arange(480) * np.pi / 12)
    lines = [
        "Datum;von;Zone;bis;Zone;Preis in ct/kWh",
        *(line for *_, line in price_lines({1: prices})),
    ]
    (tmp_path / "prices.csv").write_text("\r\n".join(lines))
    (tmp_path / "response.json").write_text(
        make_power_body(("2025-03-21T00:00:00+01:00", 8.125))
    )

    assert "lines adopted: 481" in run(
        "import-price-file", "--path", tmp_path / "prices.csv"
    )
    assert "lines adopted: 0" in run(
        "import-price-file", "--path", tmp_path / "prices.csv"
    )
    response_args = ("--kind", "power_price", "--path", tmp_path / "response.json")
    assert "new history lines: 1" in run("load-response-files", *response_args)
    assert "lines dropped: 1" in run("validate-prices", "--strict")
    assert "series rows: 481" in run("explore-prices")
    assert "models fitted: 1" in run("train-model")
    assert "baseline_mse" in run("evaluate-model")
    assert "forecasts saved: 24" in run("forecast-prices")
    assert "Saturday" in run(
        "sql",
        "--statement",
        "SELECT * FROM fact_price_forecast JOIN dim_time USING (time_key)",
    )

    assert "forecasts saved: 24" in run("forecast-prices", "--before", "2025-03-21")
    assert "2025-03-21:17-00|2025-03-21:19-00" in run(
        "find-cheapest-hours", "--hours", 3
    )
    assert "2025-03-21" not in run("find-cheapest-hours", "--first-day", "2025-03-22")
    run("check-forecasts", "--output", tmp_path / "checked")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "checked")),
        "forecast_day",
        "priced_hours",
        "bias",
    ) == [
        (day("2025-03-21"), 1, pytest.approx(-0.125, abs=0.01)),
        (day("2025-03-22"), 0, None),
    ]

    run("export-price-files", "--path", tmp_path / "exported")
    exported = "".join(
        file.read_text()
        for file in sorted((tmp_path / "exported/market_id=1").glob("part-*"))
    )
    assert exported.splitlines() == [*lines, "21.03.2025;00:00;CET;01:00;CET;8,13"]


def test_daily_scheduled_commands_end_to_end(run, source, tmp_path):
    tables = EdgeCaseRowGenerator(seed=4).tables()
    source_args = ("--source", source.put(**tables).folder)
    (tmp_path / "orders.csv").write_text(
        "a,b,c,d,e\n900,1,2025-04-30,10.00,2025-04-30\n"
    )
    (tmp_path / "positions.csv").write_text("a,b,c,d,e\n900,1,5,10.00,900\n")
    write_rows(tmp_path / "inbox/1.parquet", "stock_entries", tables["stock_entries"])

    for command in (
        "load-dimensions",
        "reload-recipes",
        "load-power-prices",
        "load-steel-prices",
        "load-news",
    ):
        run(command, *source_args)
    assert "rows_offered" in run("load-facts", *source_args, "--run-day", "2025-04-30")
    assert "fact_production" in run("complete-time-dimension")
    assert "2024-12-31" in run(
        "backfill-production", *source_args, "--first-day", "2024-12-01"
    )
    date_range_args = ("--first-day", "2025-04-29", "--last-day", "2025-04-30")
    assert "days rebuilt: 2" in run("backfill-stock", *source_args, *date_range_args)
    run("take-over", *source_args, "--last-day", "2025-04-29")
    file_args = (
        "--orders",
        tmp_path / "orders.csv",
        "--positions",
        tmp_path / "positions.csv",
    )
    assert "new positions: 1" in run(
        "run-intake", *source_args, *file_args, "--run-day", "2025-04-30"
    )
    run("follow", "--stream", "stock-alerts", "--inbox", tmp_path / "inbox")

    count_command = (
        "sql",
        "--statement",
        "SELECT count(*) FROM orders UNION ALL SELECT count(*) FROM stock_alerts",
    )
    counts_before = run(*count_command)
    run("compact")
    assert run(*count_command) == counts_before
    superseded = run("list-superseded")
    assert "/orders/load-0000000001-" in superseded
    assert "/orders/versions/0000000002.json" in superseded
    assert "/orders/versions/0000000003.json" not in superseded


def test_news_commands_apply_since_date_and_custom_rules(
    run, warehouse, source, tmp_path
):
    rules_args = ("--rules", tmp_path / "rules.toml")
    rules_args[1].write_text(
        'keywords = ["coal"]\n[categories]\nFuel = ["coal"]\n[word_scores]\ncheap = 0.4'
    )
    fetch_rows = [
        make_fetch_row(
            fetch_id,
            "news_feed",
            make_feed_body(
                make_feed_item(link, "Coal is cheap"), make_feed_item("steel")
            ),
            fetched_at,
        )
        for fetch_id, (link, fetched_at) in enumerate(
            {"old": "2025-02-28 23:59", "new": "2025-03-01"}.items()
        )
    ]
    write_rows(tmp_path / "inbox/1.parquet", "web_fetches", fetch_rows[1:])

    run(
        "load-news",
        "--source",
        source.put(web_fetches=fetch_rows).folder,
        "--since",
        "2025-03-01",
        *rules_args
    )
    run("follow-news", "--inbox", tmp_path / "inbox", *rules_args)
    for spec in (NEWS, FEED_NEWS):
        assert collect_sorted_rows(
            warehouse[spec].read(), "link", "category", "sentiment"
        ) == [("new", "Fuel", "positiv")]


def test_query_accepts_settings(source, capsys):
    source.put(stock_entries=[(1, 7, 10, 5, "2025-06-01")])
    args = [
        "--name",
        "stock_as_of_entries",
        "--source",
        source.folder,
        "--settings",
        "day=2025-06-02",
    ]
    assert main(["query", *args]) == 0
    assert "2025-06-01" in capsys.readouterr().out


def test_failed_step_returns_nonzero_exit_code(run, source):
    source.spoil("products")
    assert "product failed" in run(
        "load-dimensions", "--source", source.folder, status=1
    )
    assert main(["query", "--name", "dimensions_job", "--source", source.folder]) == 1


def test_forecast_without_model_fails_with_actionable_error(warehouse, capsys):
    assert main(["forecast-prices", "--warehouse", warehouse.folder.path]) == 1
    assert "train one first" in capsys.readouterr().err


def test_lists_queries_and_writes_query_output(spark, source, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    source.put(purchase_orders=[(1, 1, 5, "2025-01-01", "2025-01-04")] * 2)
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "--name",
                "material_inflow",
                "--source",
                source.folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "purchases", "inflow"
    ) == [(2, 10)]

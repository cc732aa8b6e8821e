"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from orderloom.cli import main
from orderloom.registry import QUERIES
from tests.marketplaces import build_small_shop_rows, write_csv_exports

pytestmark = pytest.mark.usefixtures("spark")


def test_sql_reads_output_built_with_custom_file_names_and_settings(tmp_path, capsys):
    data_dir = write_csv_exports(tmp_path / "in", build_small_shop_rows())
    (tmp_path / "in" / "shop_orders.csv").rename(tmp_path / "in" / "orders_2018.csv")
    output_args = ["--output-dir", f"{tmp_path}/out", "--format", "parquet"]
    settings_args = [
        "--valid-statuses",
        "delivered,shipped",
        "--snapshot",
        "2017-12-31",
    ]
    file_args = ["--file", "shop_orders", "orders_2018.csv"]
    assert (
        main(
            ["build", "--data-dir", data_dir, *output_args, *settings_args, *file_args]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "SELECT value FROM kpi_summary WHERE metric = 'total_sales'",
                *output_args,
            ]
        )
        == 0
    )
    assert "|350.25|" in capsys.readouterr().out


def test_build_with_custom_time_formats_and_source_order_home_rule(tmp_path):
    orders = [
        ("o02", "c2", "delivered", "02/01/2017 09:00"),
        ("o01", "c1", "delivered", "01/31/2017 10:00"),
    ]
    data_dir = write_csv_exports(
        tmp_path / "in", build_small_shop_rows() | {"shop_orders": orders}
    )
    io_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        f"{tmp_path}/out",
        "--no-multiline-csv",
    ]
    settings_args = [
        "--time-formats",
        "yyyy-MM-dd,MM/dd/yyyy HH:mm",
        "--home-rule",
        "source_order",
    ]
    assert main(["build", *io_args, *settings_args]) == 0
    assert (tmp_path / "out" / "geo_sales.csv").read_text().splitlines()[1:] == [
        "AA,100.00,1,1,-23.5,-46.5,100.0,",
        "BB,50.00,1,1,-22.0,-43.0,50.0,0.0",
    ]


def test_missing_export_returns_nonzero_exit_code(tmp_path, caplog):
    assert (
        main(["build", "--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"])
        == 1
    )
    assert f"{tmp_path}/shop_orders.csv" in caplog.text


def test_query_applies_settings_and_saves_result(corner_shop, tmp_path):
    options = [
        "--data-dir",
        corner_shop,
        "--churn-window-days",
        "0",
        "--save",
        f"{tmp_path}/new",
    ]
    assert main(["query", "churn_check", *options]) == 0
    assert main(["query", "churn_flag", *options]) == 1
    (part_file,) = tmp_path.glob("new/*.csv")
    assert part_file.read_text().splitlines()[1].startswith("6,1,7,")


def test_query_rejects_unsupported_option(corner_shop, caplog):
    options = ["--data-dir", corner_shop, "--churn-window-days", "9"]
    assert main(["query", "order_revenue", *options]) == 1
    assert "takes no settings" in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)

"""End-to-end CLI tests, from file ingestion to reports."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, data_files
from tillhouse import cli
from tillhouse.jobs import JOBS
from tillhouse.model import FACT_SALES, MALFORMED_PRODUCTS, ORDER_HEADER, USERS_CLEAN
from tillhouse.streaming.tables import LIVE_FACT_SALES

# Synthetic delivery files.
FIRST_DELIVERY = {
    "orders.csv": [
        ORDER_HEADER,
        "1,1,2,2026-05-03 10:00:00,5.00,1,France",
        "1,1,2,03/05/2026,5.00,1,Frnace",
        "2,9,1,2026-05-04 10:00:00,7.00,,Allemagne",
        "3,1,,2026-05-04 10:00:00,7.00,1,Italy",
    ],
    "products.jsonl": [
        '{"id": 1, "title": "Lamp", "price": 5, "discountPercentage": 10}',
        "oops",
    ],
    "users.jsonl": ['{"id": 1, "firstName": "Ulmo", "lastName": "Peled"}'],
}


def deliver(delivery_dir, lines_by_file: dict[str, list[str]]) -> str:
    delivery_dir.mkdir()
    for name, lines in lines_by_file.items():
        (delivery_dir / name).write_text("\n".join(lines))
    return str(delivery_dir)


def test_imported_deliveries_are_usable_by_all_job_types(spark, tmp_path, lake, capsys):
    def run_cli(*args: str) -> int:
        return cli.main([*args, "--root", lake.root])

    first_delivery_dir = deliver(tmp_path / "first", FIRST_DELIVERY)
    assert (
        run_cli(
            "import_delivery", "--data-dir", first_delivery_dir, "--day", "2026-05-05"
        )
        == 0
    )
    assert_rows_equal(lake.read(MALFORMED_PRODUCTS), [("oops",)])
    assert run_cli("run_quality_checks") == 0

    user_files = data_files(lake.path(USERS_CLEAN))
    second_delivery = {
        "orders.csv": [ORDER_HEADER, "C4,1,-1,2026-05-05,5.00,1,France"],
        "products.jsonl": ['{"id": 1, "title": "Lamp"}', '{"id": 1, "title": "Light"}'],
    }
    assert (
        run_cli(
            "import_delivery",
            "--data-dir",
            deliver(tmp_path / "second", second_delivery),
        )
        == 0
    )
    assert data_files(lake.path(USERS_CLEAN)) == user_files
    assert run_cli("run_quality_checks") == cli.EXIT_CHECK_FAILED

    output_path = str(tmp_path / "revenue")
    assert (
        run_cli("revenue_by_country", "--as-of", "2026-05-31", "--output", output_path)
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [(None, 12.0), ("DE", 7.0), ("FR", 5.0)]
    )

    assert run_cli("watch_landing_folder") == 0
    assert_rows_equal(
        lake.read(LIVE_FACT_SALES).drop("month_id"), lake.read(FACT_SALES)
    )

    spark.sql("DROP TABLE dim_customer")
    capsys.readouterr()
    assert run_cli("sql", "SELECT upper(firstname) FROM dim_customer") == 0
    assert "ULMO" in capsys.readouterr().out


def test_first_delivery_requires_all_three_files(spark, tmp_path, lake):
    delivery_dir = deliver(
        tmp_path / "partial", {"orders.csv": FIRST_DELIVERY["orders.csv"]}
    )
    with pytest.raises(FileNotFoundError, match="products.jsonl"):
        JOBS["import_delivery"](spark, delivery_dir, lake.root)
    assert not data_files(lake.root)


def test_every_job_has_subcommand_with_typed_options():
    parser = cli.build_parser()
    assert all(parser.parse_args([name]).command == name for name in JOBS)
    options = parser.parse_args(["stock_cover", "--as-of", "today", "--days", "30"])
    assert (options.as_of, options.days) == (date.today(), 30)
    assert parser.parse_args(["refresh_lake", "--resume"]).resume


def test_job_requires_lake_or_feeds(spark, lake, capsys):
    for root_args in ([], ["--root", lake.root]):
        with pytest.raises(SystemExit):
            cli.main(["monthly_trend", *root_args])
    assert "there is no feed orders_raw" in capsys.readouterr().err

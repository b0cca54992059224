"""Tests for the command-line interface."""

import json

import pytest

from feira.cli import build_parser, main
from feira.commands import COMMAND_GROUPS
from feira.domain import Period, Warehouse
from feira.plans import documents
from feira.sources.order_years import declared_years
from tests.support import parse_utc, read_csv


@pytest.mark.parametrize("topic", COMMAND_GROUPS)
def test_every_command_has_help_text(topic, capsys):
    parser = build_parser()
    for command in COMMAND_GROUPS[topic]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([command, "--help"])
        assert exc_info.value.code == 0
        assert f"usage: feira {command}" in capsys.readouterr().out
        assert command in parser.format_help()


@pytest.mark.parametrize("modes", [[], ["--full", "--incremental"]])
def test_sync_requires_exactly_one_mode(modes):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(["sync-orders", "data", "store", *modes])
    assert exc_info.value.code == 2


def test_options_are_parsed_to_parameter_types():
    parse_args = build_parser().parse_args
    dashboard_args = parse_args(
        [
            "state-dashboard",
            "data",
            "--states",
            "SP",
            "RJ",
            "--since",
            "2018-05-01T00:00-03:00",
        ]
    )
    assert (dashboard_args.states, dashboard_args.since) == (
        ["SP", "RJ"],
        parse_utc("2018-05-01 03:00"),
    )
    count_args = parse_args(
        [
            "count-orders",
            "data",
            "--periods",
            '{"name": "recent", "start": "2018-05-01"}',
        ]
    )
    assert count_args.periods == [Period("recent", parse_utc("2018-05-01"))]
    warehouse_args = parse_args(
        [
            "nearest-warehouse",
            "data",
            "--warehouses",
            '{"name": "X", "lng": 1, "lat": 2, "active": false}',
        ]
    )
    assert warehouse_args.warehouses == [Warehouse("X", 1.0, 2.0, False)]


def test_end_to_end_from_exports_to_report(spark, odd_exports, store, tmp_path, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    assert "|order_items" in run_cli("load", odd_exports.export_dir, store.root)
    run_cli("add-year", store.root, 2021)
    assert 2021 in declared_years(store.snapshot())

    run_cli("sync-orders", store.root, store.root, "--full")
    order_count = store.read("shop_orders").count()
    assert "unexpected" not in run_cli(
        "inventory",
        store.root,
        "--expected-rows",
        json.dumps({documents.ORDERS: order_count}),
    )

    statement = f"SELECT order_id, items, shipping_cost(customer.customer_id) AS cost FROM {documents.ORDERS}"
    run_cli("sql", store.root, statement, "--output", tmp_path, "--format", "csv")
    exported_rows = read_csv(tmp_path, "sql-*/result.csv/*.csv")
    assert len(exported_rows) == order_count and all(
        float(row["cost"]) >= 5 for row in exported_rows
    )


def test_missing_table_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="feira monthly-volume: .* no shop_orders.parquet"
    ):
        main(["monthly-volume", str(tmp_path)], spark)

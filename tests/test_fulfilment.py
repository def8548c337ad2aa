"""Tests that fulfilment queries and exports use the latest record for each order."""

import csv
from pathlib import Path

import pytest

from storetally.orders import (
    export_order_lines,
    export_picking_list,
    memo_order_details,
    orders_to_ship,
    reconcile_orders,
    top_backlog_families,
    backlog_lines,
)
from tests.records import day, item, make_oms_order, make_order
from tests.support import collect_sorted_tuples

DELIVERIES = [
    {
        "receiver_name": "김",
        "receiver_call": "0091",
        "zipcode": "00123",
        "addr1": ' 1, "Main"\nStreet',
        "addr2": None,
    },
    {"receiver_name": "second"},
]


@pytest.fixture
def orders(rows):
    return rows(
        "oms_orders",
        make_oms_order(1, "shipped", item("cap"), order_memos=[{"memo": "old"}]),
        make_oms_order(
            5,
            "shipped",
            item("cap"),
            status="OSS03",
            order_memos=[{"memo": "old", "is_del": "Y"}],
        ),
        make_oms_order(2, "waiting", item("tee"), status="OSS01"),
        make_oms_order(
            3,
            "waiting",
            item("tee [AB1]", 2, size="M", colour="red"),
            item("tee [AB2]", None),
            order_delivery_list=DELIVERIES,
        ),
        make_oms_order(
            4,
            "misdated",
            item(None),
            on="2025-02-30",
            order_memos=[{"memo": "a", "is_del": "y"}, None],
        ),
        {"seq": 6, "extract_id": 1, "order_no": "bare", "section_status_cd": "OSS02"},
    )


def test_backlog_uses_latest_order_status(orders):
    backlog = collect_sorted_tuples(
        orders_to_ship(orders), "order_no", "line_count", "waiting_qty"
    )
    assert backlog == [("bare", 0, 0), ("misdated", 1, 1), ("waiting", 2, 3)]
    families = collect_sorted_tuples(top_backlog_families(backlog_lines(orders)))
    assert families == [(1, "tee", 3, 2, 3), (2, "기타", 1, 2, 3)]


def test_order_with_active_memos_is_listed_once(orders):
    (memo_order,) = memo_order_details(orders).collect()
    assert (memo_order.order_no, memo_order.memos) == (
        "misdated",
        [("a", "", "", "N"), ("", "", "", "N")],
    )


def test_picking_list_round_trips_through_csv(orders, tmp_path):
    assert export_picking_list(orders, tmp_path).lines == 3
    export = export_picking_list(orders, tmp_path, last=day("2025-12-31"))
    assert (export.orders, export.lines) == (1, 2)

    (path,) = Path(export.folder).glob("*.csv")
    with path.open(encoding="utf-8-sig", newline="") as file:
        header, first_row, _ = csv.reader(file)
    assert header == [name for name in export.rows.columns if name != "line_no"]
    assert first_row[4:] == [
        "김",
        "0091",
        "00123",
        '1, "Main"\nStreet',
        "tee [AB1]",
        "size:M, colour:red",
        "2",
        "100",
    ]


def test_order_line_export_filters_by_date_range_and_status(orders, tmp_path):
    order_date = day("2025-02-01")
    assert export_order_lines(orders, tmp_path, order_date, order_date).lines == 3
    assert collect_sorted_tuples(
        export_order_lines(orders, tmp_path, order_date, order_date, "OSS03").rows,
        "order_no",
    ) == [("shipped",)]
    assert (
        export_order_lines(orders, tmp_path, day("2025-02-02"), day("2025-03-31")).lines
        == 0
    )


def test_reconciles_shop_and_oms_orders(rows):
    shop_orders = rows(
        "shop_orders",
        make_order(1, 5, no="a"),
        make_order(2, None, no="a"),
        make_order(3, 5, no="b"),
        make_order(4, no="c"),
        make_order(5, no=""),
    )
    oms_orders = rows(
        "oms_orders",
        make_oms_order(1, "a"),
        make_oms_order(2, "b", payment_price=6),
        make_oms_order(3, "d"),
        make_oms_order(4, ""),
    )
    assert collect_sorted_tuples(
        reconcile_orders(shop_orders, oms_orders).drop("oms_status")
    ) == [
        ("a", "match", 0, 0, 2, 1),
        ("b", "amount_differs", 5, 6, 1, 1),
        ("c", "shop_only", 1_000, None, 1, 0),
        ("d", "oms_only", None, 0, 0, 1),
    ]

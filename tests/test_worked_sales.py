"""Test sales and order queries on small synthetic datasets against hand-calculated results."""

import pytest

from storetally import daily, orders, products
from storetally.sales import CURRENT_CELLS
from tests.records import day, item, line, make_oms_order, run
from tests.support import collect_sorted_tuples


def test_top_products_per_year(spark, data_dir):
    def make_export_row(order_no, product, qty, order_date) -> list:
        fields = {
            "order_no": order_no,
            "product": product,
            "qty": qty,
            "order_date": order_date,
        }
        return [
            {CURRENT_CELLS[name]: value for name, value in fields.items()}.get(i)
            for i in range(38)
        ]

    export_rows = [
        ["heading"] * 38,
        make_export_row("1", "a" * 48, "5", "2023-12-31 23:59"),
        make_export_row("1", "B" * 49, "5", "2023-01-01"),
        make_export_row("2", "third", "4", "2023-06-01"),
        make_export_row(None, "tee", "3", "2024-01-01 00:00"),
        make_export_row("3", "tee", "-1", "2024-05-05"),
        make_export_row("3", "tee", "9", "2024-05-05"),
        make_export_row("4", "undated", "9", None),
    ]
    input_dir = data_dir(
        export_rows=[
            (1, row_index, "f", row) for row_index, row in enumerate(export_rows)
        ]
    )
    assert collect_sorted_tuples(
        products.top_products_per_year(spark, input_dir, limit=2)
    ) == [
        (2023, 1, "B" * 49, "B" * 48 + "...", 5, 2),
        (2023, 2, "a" * 48, "a" * 48, 5, 2),
        (2024, 1, "tee", "tee", 2, 1),
    ]


def test_totals_by_product_code(spark, data_dir):
    lines = [
        line("1", "tee [AB12]", 2),
        line("1", "Tee [AB12]", 3, price=10),
        line(None, "Tee [AB12]", -1, price=10),
        line("", "[NEW] tee [AB12]"),
        line("2", "cap [AB한글]"),
        *[line("3", "hat [A1]")] * 2,
        line("4", "bag [AB12-B]"),
    ]
    assert collect_sorted_tuples(
        products.product_code_totals(spark, data_dir(stored_sales=lines))
    ) == [
        ("", "hat [A1]", 2, 3, 2, 300),
        ("AB12", "Tee [AB12]", 2, 4, 1, 220),
        ("AB한글", "cap [AB한글]", 1, 1, 1, 100),
        ("NEW", "[NEW] tee [AB12]", 1, 1, 1, 100),
    ]


def test_product_ranking_after_refresh(spark, data_dir):
    stored_sales = [
        line("1", "gone", 9, "2025-02-01"),
        line("2", "tee", 5, "2025-02-01"),
        line(None, "tee", 1, "2025-02-01", status=""),
        line("3", "cap", 4, None),
        line("4", "last", 1, "2025-01-31"),
    ]
    oms_orders = [
        make_oms_order(1, "5", item("old", 50)),
        make_oms_order(2, "5", item("tee", 3, 10), item("new", 7), extract=2),
    ]
    ranking_df = products.refreshed_product_ranking(
        spark, data_dir(stored_sales=stored_sales, oms_orders=oms_orders), limit=3
    )
    assert collect_sorted_tuples(ranking_df) == [
        (1, "new", 7, 1, 700, None, None),
        (2, "cap", 4, 1, 400, 4, 3),
        (3, "tee", 4, 1, 130, 6, 2),
    ]


def test_data_availability(spark, data_dir):
    lines = [
        *[line("1", "tee", on="2024-01-01")] * 2,
        line("2", "tee", on="2022-12-31"),
        line("3", "tee", on=None),
    ]
    input_dir = data_dir(stored_sales=lines, daily_runs=[run(1, "2025-06-30")])
    expected_coverage = True, 4, [2022, 2024], day("2024-01-01"), day("2025-06-30")
    assert collect_sorted_tuples(daily.data_availability(spark, input_dir)) == [
        (*expected_coverage, True)
    ]
    assert collect_sorted_tuples(
        daily.data_availability(spark, input_dir, day("2025-07-01"))
    ) == [(*expected_coverage, False)]
    assert collect_sorted_tuples(daily.data_availability(spark, data_dir())) == [
        (False, 0, [], None, None, False)
    ]


@pytest.fixture
def desk(data_dir):
    def make_payment_info(*payments: list, **amounts) -> dict:
        entries = (
            [{"easy": {"body_data": {"payment_method": method}}} for method in methods]
            for methods in payments
        )
        return {"payment_list": [{"data": data} for data in entries], **amounts}

    amounts = {"total_price": 90, "total_delivery_price": 3, "total_discount_price": 2}
    mixed_payment = make_payment_info(["A", "B"], [None, "", "C", "D"], [], **amounts)
    items = (item("x", 2), item("y", None))
    web_channel = {"sale_channel_name": "web"}
    return data_dir(
        oms_orders=[
            make_oms_order(1, "a", item("tee", 99), payment_price=999, on="2025-03-01"),
            make_oms_order(
                2,
                "a",
                *items,
                status="OSS03",
                payment_price=91,
                payment_info=mixed_payment,
                **web_channel
            ),
            make_oms_order(
                3,
                "b",
                status="SHIPPED",
                payment_price=9,
                payment_info=make_payment_info(["C"]),
                orderer_name=" 김",
                **web_channel
            ),
            make_oms_order(
                4,
                "c",
                item("tee", -1),
                status="oss03",
                on="2025-01-31",
                payment_info=make_payment_info(["c"]),
                **web_channel
            ),
            make_oms_order(5, "d", status=None, on=None),
        ]
    )


def test_orders_by_status(spark, desk):
    summary = collect_sorted_tuples(orders.order_status_summary(spark, desk))
    assert summary == [
        ("", 1, 0, 0, 0),
        ("oss03", 1, 1, -1, 0),
        ("배송중", 2, 2, 3, 100),
    ]


def test_orders_by_payment_method(spark, desk):
    assert collect_sorted_tuples(orders.payment_method_mix(spark, desk)) == [
        ("", "", 1, 0, 0, 0, 0),
        ("web", "C", 2, 100, 90, 3, 2),
        ("web", "c", 1, 0, 0, 0, 0),
    ]


def test_recent_orders(spark, desk):
    expected = [
        (1, "b", "2025-02-01 01:02", "SHIPPED", "web", " 김", 9, 0),
        (2, "a", "2025-02-01 01:02", "OSS03", "web", "", 91, 2),
        (3, "c", "2025-01-31 01:02", "oss03", "web", "", 0, 1),
        (4, "d", "", "", "", "", 0, 0),
    ]
    assert collect_sorted_tuples(orders.recent_orders(spark, desk)) == expected
    assert (
        collect_sorted_tuples(orders.recent_orders(spark, desk, limit=1))
        == expected[:1]
    )

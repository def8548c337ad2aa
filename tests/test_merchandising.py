"""Test return rates, product option mix and best sellers by customer tier."""

from storetally import customer_analytics, products
from storetally.customers import purchases
from storetally.orders import product_lines
from tests.records import item, line, make_oms_order, make_order
from tests.support import collect_sorted_tuples


def test_return_rates_match_status_label_or_code_and_divide_by_shipped_units(rows):
    qty_by_status = {
        "취소": 2,
        "OSS08": 1,
        "환불": 1,
        "부분반품": 3,
        None: 3,
        "배송완료": -5,
    }
    lines = [
        line("1", "tee", qty, status=status) for status, qty in qty_by_status.items()
    ]
    rates_df = products.return_rates(
        rows("stored_sales", *lines, line("2", "cap", status="OSS06"))
    )
    assert collect_sorted_tuples(rates_df) == [
        ("cap", 1, 1, 0, 0, None),
        ("tee", 10, 2, 2, 600, 0.25),
    ]


def test_option_values_preserve_commas_and_colons(rows):
    qty_by_option = {
        "size:M, note:at 10:30": 1,
        "size: M ": 2,
        "size:L, note:a, b": 1,
        "free": 9,
        "": 9,
        "size:S": 0,
    }
    lines = [
        {**line("1", "tee", qty), "option_name": option}
        for option, qty in qty_by_option.items()
    ]
    assert collect_sorted_tuples(
        products.option_mix(rows("stored_sales", *lines)).drop("product")
    ) == [
        ("note", "a, b", 1, 0.5),
        ("note", "at 10:30", 1, 0.5),
        ("size", "L", 1, 0.25),
        ("size", "M", 3, 0.75),
    ]


def test_order_is_counted_once_in_latest_customer_tier(rows):
    shop_orders_df = rows(
        "shop_orders",
        make_order(1, 10, no="corrected", call="small"),
        make_order(2, 500_000, no="corrected", call="large"),
        make_order(3, 10, no="plain", call="small"),
        make_order(4, 10, no="unpaid", call="small", paid_at=0),
        make_order(5, 10, no="", call="small"),
    )
    oms_orders_df = rows(
        "oms_orders",
        make_oms_order(1, "corrected", item("outdated")),
        make_oms_order(2, "corrected", item("coat", 2), item("cap"), item("belt")),
        make_oms_order(3, "plain", item("tee", None)),
        *(
            make_oms_order(seq, order_no, item("ignored"))
            for seq, order_no in enumerate(["unpaid", "unknown", ""], 4)
        ),
    )
    assert collect_sorted_tuples(
        customer_analytics.best_sellers_by_tier(
            purchases(shop_orders_df), product_lines(oms_orders_df), 2
        )
    ) == [
        ("10만원미만", 1, "tee", 1),
        ("40만원이상", 1, "coat", 2),
        ("40만원이상", 2, "belt", 1),
    ]

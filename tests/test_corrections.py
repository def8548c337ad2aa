"""Tests that the edit log classifies each order change and reconciles with customer totals."""

from collections import Counter

from pyspark.sql.functions import col

from storetally.corrections import order_edits
from storetally.customers import keyed_orders, order_versions, summarize_versions
from storetally.scaling import first_per_key
from tests.records import make_order
from tests.shop import ShopDataset
from tests.support import collect_sorted_tuples


def test_classifies_each_edit_type(rows):
    versions = [
        make_order(1, 10, no="a", call="1"),
        make_order(2, 10, no="a", call=" 1 "),
        make_order(3, 10, no="a", call="1", name="Kim"),
        make_order(4, 10, None, no="a", call="1"),
        make_order(5, 8, no="a", call="1"),
        make_order(6, 7, no="a", call="2"),
        make_order(7, 0, no="a", call="2"),
        make_order(8, 7, no="a"),
        make_order(9, 7, no="a", email="e"),
    ]
    unedited = [
        make_order(10, 1, no="", call="1"),
        make_order(11, 2, no="", call="2"),
        make_order(12, 3, no="A", call="1"),
    ]
    assert collect_sorted_tuples(
        order_edits(rows("shop_orders", *reversed(versions), *unedited)).drop(
            "order_no"
        )
    ) == [
        (3, "contacts", "1", "1", 10, 10),
        (4, "redated", "1", "1", 10, 10),
        (5, "repriced", "1", "1", 10, 8),
        (6, "moved", "1", "2", 8, 7),
        (7, "withdrawn", "2", None, 7, 0),
        (9, "added", None, "e", 0, 7),
    ]


def test_hot_key_versions_can_span_multiple_tasks(rows, as_if_large):
    edits_df = order_edits(
        rows(
            "shop_orders",
            *(make_order(seq, seq, no="hot", call="1") for seq in range(1, 3_000)),
        )
    )
    assert collect_sorted_tuples(edits_df, "from_amount", "to_amount") == [
        (seq, seq + 1) for seq in range(1, 2_999)
    ]


def test_replaying_edits_on_first_versions_matches_latest_totals(spark, sample_dir):
    def get_customer_totals(versions_df):
        return Counter(
            dict(
                collect_sorted_tuples(
                    summarize_versions(versions_df), "cust_key", "total_amount"
                )
            )
        )

    orders_df = ShopDataset(spark, sample_dir).table("shop_orders")
    totals = get_customer_totals(
        first_per_key(keyed_orders(orders_df), ["order_key"], col("seq"))
    )
    edits = order_edits(orders_df).collect()
    for edit in edits:
        totals[edit.from_cust_key] -= edit.from_amount
        totals[edit.to_cust_key] += edit.to_amount
    assert edits and totals == get_customer_totals(order_versions(orders_df))

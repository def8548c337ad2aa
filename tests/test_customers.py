"""Tests for customer summaries, identity resolution, corrections and exports."""

import csv
import random
from pathlib import Path

import pytest

from storetally.customer_analytics import identity_groups
from storetally.customers import (
    CustomerSearch,
    count_paid_orders,
    customer_summary,
    export_customers_csv,
    merge_corrections,
    order_history,
    purchases,
    rebuild_customers,
    search_customers,
    sort_customers,
)
from storetally.inputs import table_schema
from storetally.storage import KeyedTable, Warehouse
from tests.records import day, make_order
from tests.support import collect_sorted_tuples


def test_summary_picks_contacts_by_seq_and_dates_chronologically(rows):
    orders = rows(
        "shop_orders",
        make_order(3, 1, None, call="1", name="Lee", email="late@example.com"),
        make_order(2, 40_000, "2024-03-01", call="1\t", name=" Kim"),
        make_order(1, 59_999, "2024-03-02", call="1", name=" "),
    )
    expected = (
        "1",
        "Kim",
        "1",
        "late@example.com",
        "",
        100_000,
        3,
        day("2024-03-01"),
        day("2024-03-02"),
        "10-20만원",
        "3회",
    )
    assert collect_sorted_tuples(customer_summary(purchases(orders))) == [expected]


def test_purchases_assigns_customer_keys_and_drops_unpaid_or_keyless_orders(rows):
    orders = rows(
        "shop_orders",
        make_order(1, call=" ", email="A@example.com", member_code="m"),
        make_order(2, email="a@example.com", paid_at=-1),
        make_order(3, member_code="m"),
        make_order(4, name="nobody"),
        make_order(5, call="1", paid_at=0),
        make_order(6, 0, call="1"),
        {"seq": 7},
    )
    assert collect_sorted_tuples(purchases(orders), "seq", "cust_key") == [
        (1, "A@example.com"),
        (2, "a@example.com"),
        (3, "m"),
    ]
    assert collect_sorted_tuples(count_paid_orders(orders)) == [
        (7, 4, 5, 4, 4_000, 1, 1_000)
    ]


def test_large_order_history_is_complete_and_sorted(rows):
    seqs = random.Random(0).sample(range(-(2**61), 2**61), 3_000)
    (history,) = order_history(
        purchases(rows("shop_orders", *(make_order(seq, call="0") for seq in seqs)))
    ).collect()
    assert [entry.order_no for entry in history.orders] == [
        f"o{seq}" for seq in sorted(seqs)
    ]


@pytest.fixture
def customers(rows):
    orders = rows(
        "shop_orders",
        make_order(1, 500_000, call="009-12", name='Kim, "J"'),
        make_order(2, 10, None, call="0034", name="lee\nS", email="KIM@example.com"),
        make_order(3, 10, None, call="0034"),
        make_order(4, 30, email="50%@example.com"),
    )
    return customer_summary(purchases(orders))


def test_search_is_literal_and_ignores_case(customers):
    searches = [
        CustomerSearch(text="kIm"),
        CustomerSearch("count", text="kim"),
        CustomerSearch("count", "1회", "%"),
    ]
    hits = collect_sorted_tuples(
        search_customers(customers, searches), "search_no", "rank", "cust_key"
    )
    assert hits == [
        (1, 1, "009-12"),
        (1, 2, "0034"),
        (2, 1, "0034"),
        (2, 2, "009-12"),
        (3, 1, "50%@example.com"),
    ]


def test_null_dates_sort_first_in_ascending_order(customers):
    sorted_df = sort_customers(customers, "last_order", descending=False)
    assert [row.total_amount for row in sorted_df.collect()] == [20, 500_000, 30]


def test_csv_export_is_spreadsheet_compatible(spark, customers, tmp_path, as_if_large):
    export_customers_csv(customers, tmp_path, CustomerSearch("count", text="kim"))
    csv_rows = []
    for path in sorted(Path(tmp_path, "customers.csv").glob("*.csv")):
        assert path.read_bytes().startswith(
            "이름,전화번호,이메일,누적금액(원),구매횟수,첫구매일,최근구매일,구간\n".encode(
                "utf-8-sig"
            )
        )
        with path.open(encoding="utf-8-sig", newline="") as file:
            csv_rows += list(csv.reader(file))[1:]
    assert csv_rows == [
        ['Kim, "J"', "009-12", "", "500000", "1", "2024-03-01", "2024-03-01", "1회"],
        ["lee\nS", "0034", "KIM@example.com", "20", "2", "", "", "2회"],
    ]


def test_rebuild_overwrites_table_using_given_timezone(rows, warehouse):
    assert (
        rebuild_customers(
            rows("shop_orders", make_order(1, call="1"), make_order(2, call="2")),
            warehouse,
        )
        == 2
    )
    assert (
        rebuild_customers(
            rows("shop_orders", make_order(3, call="3")), warehouse, "America/New_York"
        )
        == 1
    )
    assert collect_sorted_tuples(
        warehouse["customer_summary"].read(), "cust_key", "first_order"
    ) == [("3", day("2024-02-29"))]


INITIAL_ORDERS = [
    make_order(1, 100, no="refunded", call="gone"),
    make_order(2, 200, no="moved", call="old", name="Kim"),
    make_order(3, 300, no="", call="old"),
    make_order(9, 400, no="steady", call="untouched"),
]
CORRECTIONS = [
    make_order(4, 0, no="refunded", call="gone"),
    make_order(5, 200, no="moved", call="new", name="Kim"),
    make_order(6, 50, no="", call="new"),
    make_order(7, 999, no="steady", call="stale"),
]
EXPECTED_CORRECTED_CUSTOMERS = [
    ("new", "Kim", 250, 2),
    ("old", "", 300, 1),
    ("untouched", "", 400, 1),
]


def read_stored_customers(warehouse):
    return collect_sorted_tuples(
        warehouse["customer_summary"].read(),
        "cust_key",
        "name",
        "total_amount",
        "order_count",
    )


def test_merge_corrections_updates_only_affected_customers_and_is_idempotent(
    spark, rows, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=1_000)
    merge_corrections(rows("shop_orders", *INITIAL_ORDERS), warehouse)
    merge_corrections(rows("shop_orders", *CORRECTIONS), warehouse)
    assert read_stored_customers(warehouse) == EXPECTED_CORRECTED_CUSTOMERS

    table = warehouse["customer_summary"]
    versions = table.versions
    merged_version = table.versions.current()
    changed_partitions = table.changed_since(1)
    assert len(changed_partitions) == 3 and collect_sorted_tuples(
        table.read_partitions(changed_partitions), "cust_key"
    ) == [("new",), ("old",)]

    merge_corrections(rows("shop_orders", *CORRECTIONS, *INITIAL_ORDERS), warehouse)
    assert versions.current() == merged_version


def test_merge_interrupted_between_table_writes_can_be_retried(
    rows, warehouse, monkeypatch
):
    merge_corrections(rows("shop_orders", *INITIAL_ORDERS), warehouse)
    original_upsert = KeyedTable.upsert

    def fail_on_order_versions(table, *args, **kwargs):
        if table.keys == ["order_key"]:
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_order_versions)
        merge_corrections(rows("shop_orders", *CORRECTIONS), warehouse)
    merge_corrections(rows("shop_orders", *CORRECTIONS), warehouse)
    assert read_stored_customers(warehouse) == EXPECTED_CORRECTED_CUSTOMERS


def reference_identity_groups(purchases_df) -> list[tuple]:
    """Compute the expected identity groups as connected components, using a graph traversal on the driver."""
    identifiers_by_row, rows_by_identifier = {}, {}
    for row in purchases_df.collect():
        digits = "".join(filter("0123456789".__contains__, row.phone))
        contacts = {
            "phone": digits if digits.strip("0") else "",
            "email": row.email.lower(),
            "member": row.member_code,
        }
        for identifier in (pair for pair in contacts.items() if pair[1]):
            identifiers_by_row.setdefault(row, []).append(identifier)
            rows_by_identifier.setdefault(identifier, []).append(row)

    result, visited = [], set()
    for start in identifiers_by_row:
        group, stack = [], [start]
        while stack:
            if (row := stack.pop()) not in visited:
                visited.add(row)
                group.append(row)
                stack += [
                    neighbor
                    for identifier in identifiers_by_row[row]
                    for neighbor in rows_by_identifier.pop(identifier, [])
                ]
        totals = (
            len(group),
            sum(row.amount for row in group),
            len({row.cust_key for row in group}),
        )
        result += [
            (row.seq, row.cust_key, min(member.seq for member in group), *totals)
            for row in group
        ]
    return sorted(result)


def test_identity_groups_link_paid_orders_by_valid_normalized_identifiers(rows):
    orders = rows(
        "shop_orders",
        make_order(1, call="009-1"),
        make_order(2, call="0091", email="A@example.com"),
        make_order(3, call="000-0000", email=" a@example.com", member_code="m"),
        make_order(4, member_code="m"),
        make_order(5, call="000-0000", member_code="0091"),
        make_order(6, call="000-0000"),
        make_order(7, 0, call="0091", member_code="0091"),
    )
    grouped = collect_sorted_tuples(
        identity_groups(purchases(orders)),
        "seq",
        "group_id",
        "group_orders",
        "group_keys",
    )
    assert grouped == [
        (1, 1, 4, 4),
        (2, 1, 4, 4),
        (3, 1, 4, 4),
        (4, 1, 4, 4),
        (5, 5, 1, 1),
    ]


def test_identity_groups_match_reference_on_random_contacts_with_phone_skew(
    rows, as_if_large
):
    rng = random.Random(1)

    def random_contact(prefix: str) -> str | None:
        return rng.choice([None, "", f"{prefix}{rng.randrange(150)}"])

    random_orders = [
        make_order(
            seq,
            seq,
            call=random_contact("0-"),
            email=random_contact("E"),
            member_code=random_contact("m"),
        )
        for seq in range(1, 400)
    ]
    hot_key_orders = [
        make_order(seq, call="9", email=f"own{seq}") for seq in range(400, 600)
    ]
    purchases_df = purchases(rows("shop_orders", *random_orders, *hot_key_orders))
    assert collect_sorted_tuples(
        identity_groups(purchases_df)
    ) == reference_identity_groups(purchases_df)


def test_identity_groups_match_reference_on_sample_data(spark, sample_dir):
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{sample_dir}/shop_orders.parquet"
    )
    purchases_df = purchases(shop_orders)
    assert collect_sorted_tuples(
        identity_groups(purchases_df)
    ) == reference_identity_groups(purchases_df)

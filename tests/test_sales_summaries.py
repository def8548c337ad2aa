"""Tests that sales summaries match the sales lines, reflect every refresh and avoid full scans."""

from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from storetally.sales import overwrite_product_sales, refresh_sales
from storetally.sales_summaries import (
    attach_rates,
    compute_period_totals,
    product_seasons,
    read_period,
    refresh_summaries,
    sales_totals,
)
from storetally.status_history import merge_statuses, get_statuses_as_of
from storetally.storage import DatePartitionedTable, Warehouse
from tests.records import day, item, line, make_oms_order
from tests.support import collect_sorted_tuples

LINES = [
    line("both", "tee", 1, "2024-01-31"),
    line("both", "tee", 2, "2024-12-01"),
    line("both", "cap", -1, "2024-12-01"),
    line("", "tee", 4, "2024-03-01"),
    line(None, "tee", 8, "2024-03-01"),
    line("undated", "cap", 16, None),
    line("withdrawn", "hat", 32, "2025-02-01"),
]


def test_orders_count_once_per_period_and_refresh_removes_stale_totals(
    spark, rows, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    overwrite_product_sales(rows("stored_sales", *LINES), warehouse)
    assert len(refresh_summaries(warehouse)) == 5

    def get_totals(**filters):
        return collect_sorted_tuples(
            sales_totals(warehouse, **filters), "total_qty", "order_count"
        )[0]

    assert get_totals() == (62, 4) and get_totals(
        products=["tee", "cap"], year=2024
    ) == (14, 2)
    assert get_totals(year=2024, season="겨울") == (2, 1) and get_totals(
        products=["none"]
    ) == (0, 0)
    assert get_totals(first=day("2024-02-01"), last=day("2024-12-01")) == (13, 2)
    assert len(sales_totals(warehouse, season="spring").inputFiles()) == 1

    new_orders = (make_oms_order(seq, f"new{seq}", item("tee")) for seq in range(200))
    refresh_sales(
        rows("oms_orders", *new_orders, make_oms_order(900, "both", item("tee"))),
        warehouse,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            DatePartitionedTable,
            "replace_partitions",
            Mock(side_effect=InterruptedError),
        )
        refresh_summaries(warehouse)
    assert (
        refresh_summaries(warehouse) == ["2025-02-01"]
        and refresh_summaries(warehouse) == []
    )
    period_totals_df = compute_period_totals(warehouse["sales_summaries"].read())
    assert all("sales_summaries" in path for path in period_totals_df.inputFiles())
    assert collect_sorted_tuples(
        period_totals_df.filter("period = 'all'"), "product", "total_qty", "order_count"
    ) == [
        (None, 231, 203),
        ("cap", 15, 2),
        ("tee", 216, 202),
    ]


def test_attach_rates_match_python_set_intersections(rows, warehouse, as_if_large):
    rng = Random(4)
    dates = ["2024-12-30", "2024-11-01", "2025-01-01", None]
    order_numbers = [*map(str, range(300)), *["bulk"] * 150, "", None]
    products = ["", *"abcdefgh", *"a" * 4]
    lines = [
        line(rng.choice(order_numbers), rng.choice(products), on=rng.choice(dates))
        for _ in range(2_000)
    ]
    overwrite_product_sales(
        rows("stored_sales", *lines, line("alone", "lonely")), warehouse
    )
    refresh_summaries(warehouse)

    orders_by_product = {"lonely": {"alone"}}
    for row in lines:
        if row["order_no"] is not None and str(row["order_date"]).startswith("2024"):
            orders_by_product.setdefault(row["product"], set()).add(row["order_no"])
    pairs = [
        (anchor, other, orders_by_product[anchor], orders_by_product[other])
        for anchor in ("a", "")
        for other in orders_by_product
    ]
    expected = sorted(
        (a, b, len(orders_a & orders_b), len(orders_a), len(orders_b))
        for a, b, orders_a, orders_b in pairs
        if a != b and orders_a & orders_b
    )

    actual = collect_sorted_tuples(
        attach_rates(
            read_period(warehouse["sales_summaries"], year=2024),
            ["a", "", "a", "lonely", "none"],
        )
    )
    assert [row[:5] for row in actual] == expected
    total_orders = len(set().union(*orders_by_product.values()))
    assert [row[-1] for row in actual] == pytest.approx(
        [
            shared_count * total_orders / count_a / count_b
            for *_, shared_count, count_a, count_b in expected
        ]
    )


def test_product_lookup_avoids_full_table_scan(spark, warehouse, configure):
    # Disable vectored I/O because Hadoop's bytes-read statistics do not include it.
    configure("parquet.hadoop.vectored.io.enabled", "false")
    sales_df = spark.range(400_000).selectExpr(
        "string(xxhash64(id)) AS order_no",
        "date_add(DATE '2024-03-01', int(id % 31)) AS order_date",
        "concat('product ', id % 1000) AS product",
        *("'' AS option_name", "1L AS qty", "10L AS price", "'done' AS status"),
    )
    overwrite_product_sales(sales_df, warehouse)

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    baseline_bytes = get_bytes_read()
    assert collect_sorted_tuples(product_seasons(warehouse, ["product 7"])) == [
        ("product 7", 2024, "spring", "", 400, 4_000, 400)
    ]
    lookup_bytes = get_bytes_read() - baseline_bytes
    warehouse["product_sales"].read().agg(
        F.max(F.hash("order_no", "order_date", "product", "qty", "price"))
    ).collect()
    assert 0 < lookup_bytes < (get_bytes_read() - baseline_bytes - lookup_bytes) / 3


def test_late_extract_splits_status_interval_and_replay_is_idempotent(rows, warehouse):
    def make_status_records(extract_id, order_no, *statuses):
        return [
            make_oms_order(
                10 * extract_id + index, order_no, status=status, extract=extract_id
            )
            for index, status in enumerate(statuses)
        ]

    initial_batch = [
        *make_status_records(1, "a", "wait"),
        *make_status_records(4, "a", "sent", "wait"),
        *make_status_records(6, "a", "wait"),
        *make_status_records(4, "", None),
    ]
    for batch in (
        initial_batch,
        make_status_records(2, "a", "held"),
        initial_batch[:2],
    ):
        merge_statuses(rows("oms_orders", *batch), warehouse)
    history_df = warehouse["order_status_history"].read()
    assert collect_sorted_tuples(history_df) == [
        ("", 1, "", None, 4, None, 1),
        ("a", 1, "wait", None, 1, 2, 1),
        ("a", 2, "held", "wait", 2, 4, 1),
        ("a", 3, "wait", "held", 4, None, 2),
    ]
    assert collect_sorted_tuples(get_statuses_as_of(history_df, 3)) == [
        ("a", "held", 2)
    ]
    assert collect_sorted_tuples(get_statuses_as_of(history_df, 4)) == [
        ("", "", 4),
        ("a", "wait", 4),
    ]

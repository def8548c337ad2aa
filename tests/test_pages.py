"""Test ingestion, crawl audits and customer updates from landed API responses. All payloads are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from storetally.ingest import (
    OMS,
    SHOP,
    crawl_completeness,
    decode_pages,
    ingest_pages,
    land_pages,
    landed_orders,
    read_landed_pages,
    scan_oms_orders,
    scan_shop_orders,
    stage_orders,
)
from storetally.inputs import table_schema
from storetally.landed import (
    UpdateResult,
    export_customers_json,
    update_customers,
    update_log,
)
from storetally.orders import flatten_order_items, matches_order_filter
from storetally.storage import AlreadyRunning, read_json
from tests.records import day, make_order, page, make_shop_response
from tests.support import assert_same_rows, collect_sorted_tuples

RESPONSES = [
    page(1, 1, 0, make_shop_response(make_order(1, call="1"), pages=2)),
    page(
        2,
        1,
        0,
        make_shop_response(
            make_order(2, 10, call="1", name="김"), make_order(3, 0), pages=9
        ),
    ),
    page(3, 1, 0, json.dumps(make_shop_response(make_order(4)))[:-1]),
    page(4, 1, 1, {"code": -7}),
    page(5, 1, 1, make_shop_response(make_order(5, 20, call="2"))),
    page(6, 2, 0, make_shop_response(make_order(6, 40, call="2"), pages=2)),
    page(7, 2, 1, {**make_shop_response(make_order(7)), "code": -2}),
    page(8, 3, 0, None),
    page(9, 1, 0, make_shop_response(make_order(8)), feed="oms"),
]


def test_ingest_keeps_latest_valid_response_and_quarantines_invalid_ones(
    rows, warehouse
):
    for _ in range(2):
        ingested_df = ingest_pages(rows("api_pages", *RESPONSES), "shop", warehouse)
    actual = collect_sorted_tuples(
        ingested_df, "crawl_id", "page_no", "position", "order_no"
    )
    assert actual == [
        (1, 0, 1, "o2"),
        (1, 0, 2, "o3"),
        (1, 1, 1, "o5"),
        (2, 0, 1, "o6"),
    ]
    quarantined = collect_sorted_tuples(
        warehouse["quarantined_shop_pages"].read(), "page_id", "reason", "code"
    )
    assert quarantined == [
        (3, "malformed", None),
        (7, "error", -2),
        (8, "malformed", None),
    ]


def test_landing_preserves_all_response_bodies(spark, rows, tmp_path):
    responses_df = rows(
        "api_pages",
        *RESPONSES,
        page(10, 4, 0, '{\n "a": "\\u00e9\t"}'),
        page(11, 4, 0, ""),
    )
    land_pages(responses_df, str(tmp_path))
    assert_same_rows(
        read_landed_pages(spark, str(tmp_path)).select(*responses_df.columns),
        responses_df,
    )


def test_type_mismatch_affects_only_the_invalid_value(rows):
    records = [
        7,
        {"order_no": 12, "order_time": "soon", "payment": {"payment_amount": 5}},
        None,
    ]
    decoded_df = decode_pages(
        rows("api_pages", page(1, 1, 0, {"code": 200, "data": {"list": records}})), SHOP
    )
    actual = collect_sorted_tuples(
        scan_shop_orders(decoded_df),
        "position",
        "order_no",
        "order_time",
        "payment.payment_amount",
    )
    assert actual == [(1, None, None, None), (2, "12", None, 5), (3, None, None, None)]


def test_filters_oms_orders_by_page_limit_status_and_date(rows):
    def make_response(page_no, order_no, status, order_date):
        sections = [
            None,
            {
                "orderSectionItemList": [
                    {"prodName": "tee", "optionInfo": [{"key": "size"}]},
                    None,
                ]
            },
        ]
        record = {
            "orderNo": order_no,
            "sectionStatusCd": status,
            "orderDate": order_date,
            "orderSectionList": sections,
        }
        return page(page_no, 1, page_no, {"data": {"list": [record]}}, "oms")

    responses = [
        make_response(1, 10**25 + 1, "OSS02", "2025-02-01T23:59:59Z"),
        make_response(2, "shipped", "OSS03", "2025-02-01"),
        make_response(3, "early", "OSS02", "2025-01-31"),
        make_response(4, "on a later page", "OSS02", "2025-02-01"),
    ]
    recent_orders_df = scan_oms_orders(
        decode_pages(rows("api_pages", *responses), OMS), max_pages=3
    )
    lines_df = flatten_order_items(
        recent_orders_df.filter(matches_order_filter(["OSS02"], day("2025-02-01"))),
        status="picked",
    )
    expected_order_no = str(10**25 + 1)
    actual = collect_sorted_tuples(
        lines_df,
        "order_no",
        "line_no",
        "product",
        "option_name",
        "qty",
        "price",
        "status",
    )
    assert actual == [
        (expected_order_no, 1, "tee", "size:", 1, 0, "picked"),
        (expected_order_no, 2, "", "", 1, 0, "picked"),
    ]


def test_crawl_audit(rows):
    large_crawl_with_gap = [
        page(20 + page_no, 4, page_no, make_shop_response(pages=10**15))
        for page_no in (-1, 0, 1, 3)
    ]
    empty_pages = [
        page(30, 5, 1, {"code": 200, "data": {"list": []}}),
        page(31, 6, 0, make_shop_response(pages=0)),
    ]
    audit_df = crawl_completeness(
        decode_pages(
            rows("api_pages", *RESPONSES, *large_crawl_with_gap, *empty_pages), SHOP
        )
    )
    assert collect_sorted_tuples(audit_df.drop("feed")) == [
        (1, 3, 1, 0, 1, 2, 0, None, True),
        (2, 1, 0, 1, 0, 2, 1, 1, False),
        (3, 0, 0, 0, 1, None, None, 0, False),
        (4, 4, 0, 0, 0, 10**15, 10**15 - 3, 2, False),
        (5, 1, 0, 0, 0, 1, 1, 0, False),
        (6, 1, 0, 0, 0, 0, 0, None, True),
    ]


def test_update_uses_only_complete_crawls(rows, warehouse):
    assert update_customers(rows("api_pages", *RESPONSES), warehouse) == UpdateResult(
        1, 2, 3, 2, 30
    )
    assert collect_sorted_tuples(
        warehouse["rejected_crawls"].read(), "crawl_id", "resume_page"
    ) == [(2, 1), (3, 0)]
    assert update_log(warehouse).latest()["result"]["customers"] == 2

    assert update_customers(
        rows("api_pages", *RESPONSES[5:]), warehouse
    ) == UpdateResult(0, 2)
    with pytest.raises(PySparkException):
        update_customers(rows("api_pages", *RESPONSES), warehouse, tz="Nowhere/Land")
    assert "Nowhere/Land" in update_log(warehouse).latest()["error"]
    assert collect_sorted_tuples(
        warehouse["customer_summary"].read(), "cust_key", "total_amount"
    ) == [("1", 10), ("2", 20)]


def test_staged_orders_come_from_complete_crawls_with_stable_sequence_numbers(
    spark, rows, tmp_path
):
    assert stage_orders(rows("api_pages", *RESPONSES), tmp_path) == {
        "shop_orders": 3,
        "oms_orders": 0,
    }
    shop_orders_df = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{tmp_path}/shop_orders.parquet"
    )
    assert collect_sorted_tuples(shop_orders_df, "seq", "order_no") == [
        (2, "o2"),
        (3, "o3"),
        (4, "o5"),
    ]
    with pytest.raises(FileExistsError):
        stage_orders(rows("api_pages"), tmp_path)

    resumed_page = page(10, 2, 1, make_shop_response(make_order(9)))
    retried_page = page(11, 1, 0, make_shop_response(make_order(10)))
    updated_orders_df = landed_orders(
        rows("api_pages", *RESPONSES, resumed_page, retried_page), "shop_orders"
    )
    assert collect_sorted_tuples(updated_orders_df, "seq", "order_no") == [
        (4, "o5"),
        (5, "o6"),
        (6, "o9"),
        (7, "o10"),
    ]


def test_concurrent_update_is_rejected(rows, warehouse):
    with update_log(warehouse).exclusive(), pytest.raises(AlreadyRunning):
        update_customers(rows("api_pages", *RESPONSES), warehouse)


def test_json_export_is_sorted_unescaped_and_reports_bad_pages(
    spark, rows, tmp_path, as_if_large
):
    export_customers_json(
        rows("api_pages", *RESPONSES), tmp_path, datetime(2025, 1, 2, 3, 4, 5)
    )
    text = "".join(
        path.read_text("utf-8")
        for path in sorted(Path(tmp_path, "customers_data.json").glob("*.json"))
    )
    exported = [json.loads(record) for record in text.splitlines()]
    assert [(row["total_amount"], row["updated_at"]) for row in exported] == [
        (60, "2025-01-02 03:04"),
        (10, "2025-01-02 03:04"),
    ]
    assert "김" in text and "cust_key" not in text
    assert collect_sorted_tuples(
        read_json(spark, f"{tmp_path}/bad_pages.json", "page_id bigint")
    ) == [(3,), (7,), (8,)]

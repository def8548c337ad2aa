"""Tests that duplicate, separately landed or partial API responses cause no data loss. All payloads are synthetic."""

import json

from storetally import ingest, landed
from storetally.daily import DailySources, report_invalid_timestamps, run_daily
from storetally.ingest import (
    decode_and_audit_pages,
    ingest_pages,
    landed_orders,
    quarantine_table,
    stage_orders,
)
from storetally.inputs import LINE_FIELDS, oms_schema
from storetally.landed import LandedDays, run_landed_days
from storetally.sales import read_product_sales, refresh_sales
from tests.records import (
    ad,
    day,
    item,
    listing,
    make_oms_order,
    make_order,
    page,
    run,
    make_shop_response,
)
from tests.support import collect_sorted_tuples

MARCH_1 = day("2024-03-01")
MARCH_2 = day("2024-03-02")


def make_oms_page(
    page_id, crawl_id, status_by_order: dict, total_pages=1, on="2025-02-01"
) -> dict:
    sections = [{"orderSectionItemList": [{"prodName": "tee"}]}]
    records = [
        {
            "orderNo": order_no,
            "orderDate": on,
            "sectionStatusCd": status,
            "orderSectionList": sections,
        }
        for order_no, status in status_by_order.items()
    ]
    return page(
        page_id,
        crawl_id,
        1,
        {"data": {"list": records, "pagenation": {"totalPage": total_pages}}},
        "oms",
    )


def make_ad_page(
    page_id, crawl_id, page_no, spend_by_campaign: dict, on=MARCH_1
) -> dict:
    """Build an ads API page with the given spend per campaign. The ``None`` key holds account-level spend."""
    records = [
        ad(spend, 4, 150, campaign_name=name, date_start=str(on))
        for name, spend in spend_by_campaign.items()
    ]
    return page(page_id, crawl_id, page_no, {"data": records}, "ads")


COMPLETE_AD_CRAWL = [
    make_ad_page(1, 1, 1, {None: 100, "a": 60}),
    make_ad_page(2, 1, 2, {None: 7, "b": 10, "idle": 0}),
]
# The last page is deliberately truncated.
FAILED_AD_CRAWL = [
    make_ad_page(3, 2, 1, {None: 900, "a": 900}),
    make_ad_page(4, 2, 2, {"c": 50}, MARCH_2),
    page(5, 2, 3, json.dumps({"data": [ad(5)]})[:-3], "ads"),
]


def test_separately_staged_crawls_keep_latest_lines_on_replay(
    spark, rows, warehouse, tmp_path
):
    older_page = make_oms_page(10**18, 1, {"A": "OSS02", "B": ""})
    newer_page = make_oms_page(10**18 + 1, 2, {"A": "OSS04", "C": ""})
    expected_initial = [("A", "OSS02"), ("B", "")]
    expected_updated = [("A", "OSS04"), ("B", ""), ("C", "")]
    for batch_no, batch in enumerate(
        ([older_page], [newer_page], [older_page], [older_page, newer_page])
    ):
        stage_orders(rows("api_pages", *batch), tmp_path / str(batch_no))
        extracts = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
            f"{tmp_path}/{batch_no}/oms_orders.parquet"
        )
        refresh_sales(extracts, warehouse)
        assert collect_sorted_tuples(
            read_product_sales(warehouse), "order_no", "status"
        ) == (expected_updated if batch_no else expected_initial)


def test_refresh_sales_allows_seq_to_restart_in_each_extract(rows, warehouse):
    for extract_id, status in ((1, "OSS02"), (2, "OSS04"), (2, "OSS04")):
        refresh_sales(
            rows(
                "oms_orders",
                make_oms_order(1, "A", item("tee"), status=status, extract=extract_id),
            ),
            warehouse,
        )
    assert collect_sorted_tuples(
        read_product_sales(warehouse), "order_no", "status"
    ) == [("A", "OSS04")]


def test_sales_use_latest_complete_crawl_per_day(spark, data_dir):
    responses = [
        make_oms_page(1, 1, {"A": "OSS02", "B": None, "C": "OSS02"}),
        make_oms_page(2, 2, {"A": "OSS04", None: "OSS04"}),
        make_oms_page(3, 3, {"A": "OSS08"}, total_pages=2),
        make_oms_page(4, 4, {"D": "OSS01"}, on="2025-02-30"),
    ]
    lines = landed.landed_sales_refresh(spark, data_dir(api_pages=responses))
    assert collect_sorted_tuples(
        lines, "order_no", "yearmonth", "qty", "price", "status"
    ) == [
        ("A", "2025-02", 1, 0, "OSS04"),
        ("B", "2025-02", 1, 0, ""),
        ("D", None, 1, 0, "OSS01"),
    ]


def test_landing_pages_twice_creates_no_duplicates(spark, rows, warehouse, tmp_path):
    for _ in range(2):
        responses = rows(
            "api_pages",
            page(1, 1, 0, make_shop_response(make_order(1))),
            page(2, 1, 0, "<html>"),
        )
        ingest.land_pages(responses, str(tmp_path / "landing"))
    landed_pages = ingest.read_landed_pages(spark, str(tmp_path / "landing"))
    assert (
        ingest_pages(landed_pages, "shop", warehouse).count()
        == quarantine_table(warehouse, "shop").read().count()
        == 1
    )
    assert collect_sorted_tuples(
        landed_orders(landed_pages, "shop_orders"), "order_no"
    ) == [("o1",)]
    assert collect_sorted_tuples(
        decode_and_audit_pages(landed_pages, ingest.SHOP)[1], "good", "malformed"
    ) == [(1, 1)]


def test_failed_ad_crawl_does_not_override_complete_crawl(spark, data_dir):
    ad_days = landed.landed_ad_days(
        spark, data_dir(api_pages=COMPLETE_AD_CRAWL + FAILED_AD_CRAWL)
    )
    assert collect_sorted_tuples(
        ad_days, "report_date", "campaign_name", "spend", "roas", "cpa", "complete"
    ) == [
        (MARCH_1, None, 100, 1.5, 25, True),
        (MARCH_1, "a", 60, 2.5, 15, True),
        (MARCH_1, "b", 10, 15, 2, True),
        (MARCH_2, "c", 50, 3, 12, False),
    ]


def test_backlog_from_incomplete_crawl_is_flagged(spark, data_dir, caplog):
    responses = [
        make_oms_page(1, 1, {"A": "OSS02", "B": "OSS02"}),
        make_oms_page(2, 2, {"B": "OSS02"}, total_pages=2),
    ]
    backlog = landed.landed_shipping_backlog(spark, data_dir(api_pages=responses))
    assert collect_sorted_tuples(backlog, "order_no", "complete") == [
        ("A", True),
        ("B", False),
    ]
    assert "1 order crawls are incomplete" in caplog.text


def test_daily_job_handles_separate_and_replayed_feeds(rows, warehouse):
    orders_page = page(
        6,
        1,
        0,
        make_shop_response(
            make_order(1, 250), make_order(2, 0), make_order(3, 30, on="2024-03-02")
        ),
    )

    def read_stats_and_campaigns() -> tuple:
        stats = collect_sorted_tuples(
            warehouse["daily_stats"].read(),
            "has_ads",
            "spend",
            "ad_cpa",
            "shop_revenue",
            "shop_roas",
        )
        return stats, collect_sorted_tuples(
            warehouse["campaigns"].read(), "campaign_name", "spend"
        )

    assert run_landed_days(
        rows("api_pages", *COMPLETE_AD_CRAWL), warehouse
    ) == LandedDays(1, 0)
    assert run_landed_days(
        rows("api_pages", orders_page, orders_page, *FAILED_AD_CRAWL),
        warehouse,
        MARCH_1,
    ) == LandedDays(1, 1)
    assert read_stats_and_campaigns() == (
        [(True, 100, 25, 250, 2.5)],
        [("a", 60), ("b", 10)],
    )

    run_landed_days(
        rows("api_pages", *COMPLETE_AD_CRAWL, make_ad_page(7, 3, 1, {"a": 0})),
        warehouse,
    )
    assert read_stats_and_campaigns() == ([(True, 100, 25, 250, 2.5)], [])


def test_out_of_order_crawls_accumulate_orders_and_keep_latest_ad_data(rows, warehouse):
    older_batch = [
        *COMPLETE_AD_CRAWL,
        page(6, 5, 0, make_shop_response(make_order(1, 250))),
    ]
    newer_batch = [
        make_ad_page(7, 3, 1, {None: 900, "c": 800}),
        page(8, 6, 0, make_shop_response(make_order(2, 30))),
    ]
    for batch in (older_batch, newer_batch, older_batch):
        run_landed_days(rows("api_pages", *batch), warehouse)
    assert collect_sorted_tuples(
        warehouse["daily_stats"].read(), "spend", "shop_order_count", "shop_revenue"
    ) == [(900, 2, 280)]
    assert collect_sorted_tuples(warehouse["campaigns"].read(), "campaign_name") == [
        ("c",)
    ]


def test_replaying_older_run_leaves_tables_unchanged(rows, warehouse):
    campaigns = rows(
        "ad_campaign_rows", ad(10, seq=1, run_id=1, campaign_name="withdrawn")
    )
    listings = rows(
        "competitor_listings", listing(1, "rival", "old"), listing(2, "rival", "new")
    )
    for run_id in (2, 1):
        runs = rows("daily_runs", run(run_id, "2024-03-01", ad(run_id)))
        run_daily(
            DailySources(
                runs, ad_campaign_rows=campaigns, competitor_listings=listings
            ),
            warehouse,
        )
    assert (
        collect_sorted_tuples(warehouse["daily_stats"].read(), "spend") == [(2,)]
        and warehouse["campaigns"].read().isEmpty()
    )
    assert collect_sorted_tuples(warehouse["competitor_products"].read(), "name") == [
        ("new",)
    ]


def test_millisecond_timestamps_are_reported_as_invalid(rows, caplog):
    orders = rows(
        "shop_orders",
        make_order(1),
        make_order(2, on=None),
        {**make_order(3), "order_time": 1_709_262_000_000},
    )
    assert (
        report_invalid_timestamps(orders) == 1 and "beyond the year 9999" in caplog.text
    )

"""Tests for the daily job and its output tables. All model replies are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, isnull

from storetally import ads, analyses, competitors, daily
from tests.records import ad, day, listing, make_order, reply, run
from tests.support import collect_sorted_tuples

FIRST = "2024-03-01"
SECOND = "2024-03-02"
FOURTH = "2024-03-04"
TABLES = (
    "daily_stats",
    "campaigns",
    "competitor_products",
    "briefing_analysis",
    "competitor_analysis",
)


@pytest.fixture
def sources(rows):
    return daily.DailySources(
        rows("daily_runs", run(1, FIRST, ad(40, 7.9, 107)), run(2, FOURTH)),
        rows(
            "shop_orders",
            make_order(1, 2, paid_at=0),
            make_order(2, 3, fetched="2024-03-02 05:59"),
            make_order(3, 50, SECOND),
        ),
        rows(
            "ad_campaign_rows",
            ad(10, seq=1, run_id=1),
            ad(0, seq=2, run_id=1),
            ad(20, seq=3, run_id=2),
            ad(9, seq=4, run_id=7),
        ),
        rows(
            "competitor_listings",
            listing(1, "rival", "a"),
            listing(1, "rival", "a"),
            listing(2, "rival", "b"),
        ),
        rows(
            "model_replies",
            reply(1, FIRST, {"overall_assessment": "좋음"}),
            reply(2, FOURTH, {"gap": "x"}, "rival"),
        ),
    )


def row_counts(warehouse) -> list[int | None]:
    return [
        warehouse[name].read().count() if warehouse[name].exists() else None
        for name in TABLES
    ]


def test_full_run_after_single_day_run_creates_no_duplicates(sources, warehouse):
    daily.run_daily(sources, warehouse, day(FIRST))
    assert row_counts(warehouse) == [1, 1, 1, 1, 0]
    daily.run_daily(sources, warehouse)
    assert row_counts(warehouse) == [2, 2, 2, 1, 1]
    stats = collect_sorted_tuples(
        warehouse["daily_stats"].read(),
        "run_id",
        "has_ads",
        "ad_roas",
        "shop_revenue",
        "shop_aov",
        "shop_roas",
    )
    assert stats == [(1, True, 2.67, 5, 2.0, 0.12), (2, False, 0.0, 0, 0.0, 0.0)]


def test_missing_or_invalid_source_does_not_block_other_sources(sources, warehouse):
    invalid_sources = replace(
        sources,
        shop_orders=None,
        competitor_listings=None,
        ad_campaign_rows=sources.ad_campaign_rows.drop("spend"),
    )
    with pytest.raises(ExceptionGroup, match="campaigns"):
        daily.run_daily(invalid_sources, warehouse)
    assert row_counts(warehouse) == [2, None, None, 1, 1]

    daily.run_daily(sources, warehouse)
    assert row_counts(warehouse) == [2, 2, 2, 1, 1]
    assert collect_sorted_tuples(warehouse["daily_stats"].read(), "shop_revenue") == [
        (0,),
        (5,),
    ]


def test_rerun_includes_late_orders_and_is_not_overwritten_by_replay(
    sources, rows, warehouse
):
    def read_stored_stats():
        return collect_sorted_tuples(
            warehouse["daily_stats"].read(), "run_id", "spend", "shop_revenue"
        )

    daily.apply_runs(sources.daily_runs, sources.shop_orders, warehouse)
    assert read_stored_stats() == [(1, 40.0, 2), (2, 0.0, 0)]
    daily.apply_runs(
        rows("daily_runs", run(3, FIRST, started="2024-03-02 05:59")),
        sources.shop_orders,
        warehouse,
    )
    daily.apply_runs(sources.daily_runs, sources.shop_orders, warehouse)
    assert read_stored_stats() == [(2, 0.0, 0), (3, 0.0, 5)]


def test_empty_rerun_clears_only_its_report_date(sources, rows, warehouse):
    for runs in (sources.daily_runs, rows("daily_runs", run(3, FIRST))):
        ads.replace_campaign_days(sources.ad_campaign_rows, runs, warehouse)
        competitors.replace_competitor_days(
            sources.competitor_listings, runs, warehouse
        )
    for name in ("campaigns", "competitor_products"):
        assert collect_sorted_tuples(warehouse[name].read(), "report_date") == [
            (day(FOURTH),)
        ]


def test_backfill_is_idempotent_and_superseded_by_actual_run(sources, rows, warehouse):
    daily.apply_runs(sources.daily_runs, sources.shop_orders, warehouse)
    assert [
        daily.backfill_daily_stats(sources.shop_orders, warehouse) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_tuples(
        warehouse["daily_stats"].read().filter(isnull("run_id")), "shop_revenue"
    ) == [(0,), (50,)]

    daily.apply_runs(rows("daily_runs", run(3, SECOND)), sources.shop_orders, warehouse)
    assert collect_sorted_tuples(warehouse["daily_stats"].read(), "run_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_daily_gaps_late_orders_and_days_with_revenue(sources):
    orders = daily.day_orders(sources.shop_orders)
    stats = daily.daily_stats(sources.daily_runs, orders)
    assert collect_sorted_tuples(daily.gaps_per_day(stats), "gap", "direction") == [
        (-5, "below")
    ]
    late_order_stats = collect_sorted_tuples(
        daily.late_orders(sources.daily_runs, orders),
        "run_id",
        "late_orders",
        "late_revenue",
        "max_delay_hours",
    )
    assert late_order_stats == [(1, 1, 3, 5), (2, 0, 0, None)]
    assert collect_sorted_tuples(daily.days_with_revenue(stats), "period_label") == [
        ("2024-03-01 ~ 2024-03-04 (2일간)",)
    ]
    assert daily.days_with_revenue(stats, 1).isEmpty()
    assert collect_sorted_tuples(
        daily.days_with_revenue(stats.filter(col("has_shop"))), "period_label"
    ) == [("2024-03-01 하루",)]


def test_json_repair_applies_only_to_briefing_replies(rows):
    json_with_suffix = '{\n "a": 1\n}\nHope this helps!'
    replies = [
        reply(1, FIRST, '```json\n{"a": 1}\n```'),
        reply(2, FIRST, json_with_suffix),
        reply(3, FIRST, json_with_suffix, "rival"),
    ]
    recovered = analyses.recover_replies(
        rows("model_replies", *replies, reply(4, FIRST, '{"a": "[",\n"b": 1\n} bye'))
    )
    assert collect_sorted_tuples(recovered.drop("kind")) == [
        (1, "ok", '{"a": 1}'),
        (2, "repaired", '{\n "a": 1\n}'),
        (3, "failed", None),
        (4, "failed", None),
    ]


def test_analysis_upserts_keep_latest_reply_and_skip_empty_competitor_objects(
    rows, warehouse
):
    mistyped_payload = {
        "overall_assessment": "kept",
        "weekly_trends": {"rank": 1},
        "action_items": "[]",
        "optimization_suggestions": ["한글"],
    }
    older_batch = [
        reply(1, FIRST, mistyped_payload),
        reply(2, SECOND, mistyped_payload),
    ]
    older_batch += [
        reply(3, FIRST, {"highlight": "kept"}, "a"),
        reply(4, FIRST, {"highlight": "kept"}, "b"),
    ]
    newer_batch = [
        reply(5, SECOND, "sorry"),
        reply(6, FIRST, "``` { } ```", "a"),
        reply(7, FIRST, "sorry", "b"),
        reply(8, FIRST, {}, "c"),
    ]
    for batch in (older_batch, newer_batch, older_batch):
        analyses.upsert_briefing_analyses(rows("model_replies", *batch), warehouse)
        analyses.upsert_competitor_analyses(rows("model_replies", *batch), warehouse)

    briefings = collect_sorted_tuples(
        analyses.read_briefing_analyses(warehouse).drop("report_date")
    )
    assert briefings == [(1, "kept", [], [], ["한글"]), (5, "", [], [], [])]
    assert collect_sorted_tuples(
        warehouse["briefing_analysis"].read(), "optimization_suggestions"
    ) == [('["한글"]',), ("[]",)]
    assert collect_sorted_tuples(
        warehouse["competitor_analysis"].read(), "brand", "highlight"
    ) == [("a", "kept"), ("b", "분석 데이터 부족")]


@pytest.fixture
def lists(rows):
    listings = [
        listing(1, "rival", "a", "b", "a", "", "c", "sixth"),
        listing(2, "rival", "n", sort_code="NEWEST"),
    ]
    listings += [
        listing(3, "rival", "b", "a", "d"),
        listing(4, "rival"),
        listing(4, "other", "x", sort_code="CHEAPEST"),
    ]
    runs = rows(
        "daily_runs", *(run(run_id, f"2024-03-0{run_id}") for run_id in range(1, 5))
    )
    return competitors.competitor_lists(rows("competitor_listings", *listings), runs)


def test_list_changes_skip_days_without_best_sellers(lists):
    changes = collect_sorted_tuples(
        competitors.list_changes(lists), "name", "movement", "rank", "previous_rank"
    )
    assert changes == [
        ("a", "down", 2, 1),
        ("b", "up", 1, 2),
        ("c", "left", None, 5),
        ("d", "entered", 3, None),
    ]


def test_competitor_snapshot_uses_single_report_date(lists, rows):
    analyses_df = analyses.competitor_analyses(
        rows("model_replies", reply(1, SECOND, {"highlight": "new"}, "rival"))
    )
    (latest,) = competitors.competitor_snapshot(lists, analyses_df).collect()
    assert (latest.report_date, latest.new_products, latest.highlight) == (
        day("2024-03-03"),
        [],
        None,
    )
    assert collect_sorted_tuples(
        competitors.competitor_snapshot(lists, analyses_df, day(SECOND)), "highlight"
    ) == [("new",)]

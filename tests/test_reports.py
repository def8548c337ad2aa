"""Tests for daily summaries, HTML reports and LLM commentary, using stub models and synthetic responses."""

import json
import re
from pathlib import Path

import pytest

from storetally import reports
from storetally.analyses import read_briefing_analyses, upsert_briefing_analyses
from storetally.briefing import (
    CommentaryResult,
    LanguageModel,
    NoRun,
    daily_prompts,
    run_morning,
    write_commentary,
)
from storetally.daily import DailySources, run_daily
from storetally.reports import DailyTables, render_report_documents, write_reports
from storetally.sales import read_product_sales
from storetally.storage import materialize
from tests.records import ad, day, item, listing, make_oms_order, make_order, reply, run
from tests.shop import ShopDataset
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def shop(spark, data_dir):
    briefing = {
        "overall_assessment": "<b>순항</b>",
        "weekly_trends": [{"title": "주말 강세"}],
    }
    input_dir = data_dir(
        daily_runs=[
            run(1, "2024-03-01", ad(1000, 2.5, 3000)),
            run(2, "2024-03-02", ad(4000, 1200, 10700)),
            run(3, "2024-03-03"),
        ],
        shop_orders=[make_order(1, 12_345)],
        oms_orders=[
            make_oms_order(1, "a", item("tee"), on="2024-03-02", status=""),
            make_oms_order(2, "b", item("cap")),
        ],
        ad_campaign_rows=[
            ad(n * 1000, 1, 2500, seq=n, run_id=1, campaign_name=f"캠페인{n}")
            for n in range(1, 6)
        ],
        competitor_listings=[listing(1, "rival", "Tee & Cap")],
        model_replies=[
            reply(1, "2024-03-01", briefing),
            reply(2, "2024-03-01", {"highlight": "모자 인기"}, "rival"),
        ],
    )
    return ShopDataset(spark, input_dir)


def test_summary_line_uses_best_available_metrics(shop):
    assert [
        text
        for _, text in collect_sorted_tuples(
            reports.build_daily_summary_lines(shop.daily_stats), "report_date", "line"
        )
    ] == [
        "어제 1,000원 광고비 집행 · 실제 주문 1건 · 실제 매출 12,345원 · 객단가 12,345원 · 광고 ROAS 3.0x",
        "어제 4,000원 광고비로 1200명이 구매했고, 1명당 3원 들었으며, 광고비 대비 2.67배 매출 발생 (매출 10,700원)",
        "어제 0원 광고비 집행 · 클릭수 0회",
    ]


def test_digest_includes_only_sections_with_data(shop):
    (full_digest,), _, (minimal_digest,) = collect_sorted_tuples(
        reports.build_daily_digests(
            shop.daily_stats, shop.campaigns, shop.competitor_analyses
        ),
        "digest",
    )
    for expected in (
        "2024-03-01",
        "1,000원",
        "3.0x (양호)",
        "2.5건",
        "400원",
        "12,345원",
        "캠페인5 / 5,000원 / ROAS 0.5x",
        "모자 인기",
    ):
        assert expected in full_digest
    assert "캠페인2" not in full_digest and minimal_digest.count("■") == 1


def test_latest_briefing_falls_back_to_older_commentary(shop):
    briefing_df = reports.build_latest_briefing(
        shop.daily_stats, shop.briefings, day("2024-03-05")
    )
    actual = collect_sorted_tuples(
        briefing_df, "report_date", "stale", "shop_revenue", "analysis_date"
    )
    assert actual == [(day("2024-03-03"), True, None, day("2024-03-01"))]


def test_writes_one_html_escaped_report_per_day_with_page_links(shop, tmp_path):
    write_reports(DailyTables.computed(shop.spark, shop.data_dir), tmp_path)
    documents = {
        path.name: path.read_text("utf-8")
        for path in Path(tmp_path, "reports").glob("*.html")
    }
    report_names = [f"report_2024-03-0{day_number}.html" for day_number in (1, 2, 3)]
    page_names = re.findall('href="(.*?)"', documents[report_names[0]])
    assert page_names == [
        "report_2024-03-01_campaigns_1.html",
        "report_2024-03-01_brands_1.html",
    ]
    assert sorted(documents) == sorted(report_names + page_names)
    for expected in ("₩12,345", "-1건", "&lt;b&gt;순항", "주말 강세", "</html>"):
        assert expected in documents[report_names[0]]
    assert (
        "캠페인1" in documents[page_names[0]]
        and "Tee &amp; Cap" in documents[page_names[1]]
        and "모자 인기" in documents[page_names[1]]
    )
    assert re.findall("<h2>(.*?)</h2>", documents[report_names[2]]) == ["광고"]


def test_long_campaign_table_is_paginated(shop):
    inputs = (
        shop.daily_stats,
        shop.campaigns,
        shop.briefings,
        shop.competitor_lists,
        shop.competitor_analyses,
    )
    documents = dict(
        collect_sorted_tuples(
            render_report_documents(*inputs, entries_per_page=2),
            "file_name",
            "document",
        )
    )
    page_names = re.findall('href="(.*?)"', documents["report_2024-03-01.html"])
    assert [
        re.findall(r"캠페인(\d)", documents[page_name]) for page_name in page_names
    ] == [["5", "4"], ["3", "2"], ["1"], []]
    assert len(documents) == 3 + len(page_names)


def test_prompts_include_daily_metrics(shop):
    prompt_rows = daily_prompts(
        DailyTables.computed(shop.spark, shop.data_dir)
    ).collect()
    prompts = {(str(row.report_date), row.brand): row.prompt for row in prompt_rows}
    assert sorted(prompts) == [
        ("2024-03-01", ""),
        ("2024-03-01", "rival"),
        ("2024-03-02", ""),
    ]
    payload = json.loads(prompts["2024-03-01", ""].rpartition("\n\n")[2])
    assert (
        len(payload["campaigns"]),
        payload["all_campaigns"]["spend"],
        payload["shop_revenue"],
    ) == (5, 15_000, 12_345)
    assert "1. Tee & Cap / 1,000원" in prompts["2024-03-01", "rival"]


def test_campaigns_are_split_across_prompts_and_restated_day_is_reprocessed(
    spark, data_dir, warehouse
):
    def stub_model(prompt):
        payload = json.loads(prompt.rpartition("\n\n")[2])
        campaign_names = [campaign["name"] for campaign in payload["campaigns"]]
        response = {
            "overall_assessment": str(payload["spend"]),
            "optimization_suggestions": campaign_names,
        }
        return f"```json\n{json.dumps(response)}```"

    def time_out_on_last_part(prompt):
        if "part 4 of 4" in prompt:
            raise TimeoutError
        return stub_model(prompt)

    def build_prompts(spend):
        campaigns = [
            ad(1000 - n // 2, seq=n, run_id=1, campaign_name=f"c{n}")
            for n in range(100)
        ]
        input_dir = data_dir(
            daily_runs=[run(1, "2024-03-01", ad(spend))], ad_campaign_rows=campaigns
        )
        return materialize(daily_prompts(DailyTables.computed(spark, input_dir)))

    original_df = build_prompts(1_000)
    restated_df = build_prompts(9_000)
    campaign_names = [f"c{n}" for n in range(100)]
    campaigns_by_part = [
        re.findall(r'"(c\d+)"', prompt)
        for _, prompt in collect_sorted_tuples(original_df, "part", "prompt")
    ]
    assert campaigns_by_part == [
        campaign_names[:30],
        campaign_names[30:60],
        campaign_names[60:90],
        campaign_names[90:],
    ]

    for prompts_df, model_fn, expected_result, expected_assessment in (
        (original_df, stub_model, CommentaryResult(4, 0), "1000.0"),
        (restated_df, time_out_on_last_part, CommentaryResult(3, 1), "1000.0"),
        (restated_df, stub_model, CommentaryResult(1, 0), "9000.0"),
    ):
        assert (
            write_commentary(
                prompts_df, LanguageModel(model_fn, tasks=2, attempts=1), warehouse
            )
            == expected_result
        )
        analyses_df = read_briefing_analyses(warehouse)
        assert collect_sorted_tuples(
            analyses_df, "overall_assessment", "optimization_suggestions"
        ) == [(expected_assessment, campaign_names)]


def test_commentary_retries_and_rerun_sends_only_unanswered_prompts(shop, warehouse):
    seen_prompts = set()

    def flaky_model(prompt):
        if "rival" in prompt or prompt not in seen_prompts:
            seen_prompts.add(prompt)
            raise TimeoutError("busy")
        return '{"overall_assessment": "first"}'

    prompts_df = daily_prompts(DailyTables.computed(shop.spark, shop.data_dir))
    assert write_commentary(
        prompts_df, LanguageModel(flaky_model, first_pause_seconds=0), warehouse
    ) == CommentaryResult(2, 1)
    assert collect_sorted_tuples(
        warehouse["model_errors"].read(), "brand", "error"
    ) == [("rival", "TimeoutError: busy")]
    assert write_commentary(
        prompts_df, LanguageModel(lambda _: '{"gap": "second"}'), warehouse
    ) == CommentaryResult(1, 0)

    briefings = collect_sorted_tuples(
        warehouse["briefing_analysis"].read(), "reply_id", "overall_assessment"
    )
    assert briefings == [(1, "first"), (2, "first")]
    assert collect_sorted_tuples(
        warehouse["competitor_analysis"].read(), "reply_id", "gap"
    ) == [(3, "second")]


def test_new_commentary_replaces_imported_analysis(rows, warehouse):
    upsert_briefing_analyses(
        rows("model_replies", reply(700, "2024-03-01", {"overall_assessment": "old"})),
        warehouse,
    )
    schema = "report_date: date, kind: string, brand: string, part: int, prompt: string"
    prompts_df = rows(schema, (day("2024-03-01"), "briefing", "", 1, "?"))
    write_commentary(
        prompts_df, LanguageModel(lambda _: '{"overall_assessment": "new"}'), warehouse
    )
    assert collect_sorted_tuples(
        warehouse["briefing_analysis"].read(), "reply_id", "overall_assessment"
    ) == [(701, "new")]


def test_stored_tables_match_tables_computed_from_input(spark, shop, warehouse):
    run_daily(DailySources.read(spark, shop.data_dir), warehouse)
    stored = DailyTables.stored(warehouse)
    computed = DailyTables.computed(shop.spark, shop.data_dir)
    for name, df in vars(stored).items():
        assert_same_rows(df, getattr(computed, name).select(*df.columns))
    assert DailyTables.stored(warehouse, day("2024-03-02")).campaigns.isEmpty()


def test_morning_run_processes_one_day_end_to_end_and_is_idempotent(
    shop, warehouse, tmp_path
):
    model = LanguageModel(lambda _: '{"overall_assessment": "구매가 많았다"}')
    first_run, second_run = (
        run_morning(shop.data_dir, warehouse, tmp_path, day("2024-03-02"), model)
        for _ in range(2)
    )

    assert len(first_run.tables) == 6 and (
        first_run.commentary.answered,
        second_run.commentary.answered,
    ) == (1, 0)
    assert collect_sorted_tuples(warehouse["daily_stats"].read(), "run_id") == [(2,)]
    assert collect_sorted_tuples(read_product_sales(warehouse), "order_no") == [("a",)]
    (report_path,), (digest_path,) = Path(second_run.report).glob("*.html"), Path(
        second_run.digest
    ).glob("*.json")
    assert (
        "구매가 많았다" in report_path.read_text("utf-8")
        and "4,000원" in json.loads(digest_path.read_text("utf-8"))["digest"]
    )

    with pytest.raises(NoRun):
        run_morning(shop.data_dir, warehouse, tmp_path, day("2024-04-01"))

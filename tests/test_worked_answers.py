"""Test chat answers and analysis items on synthetic messages and replies against hand-calculated results."""

import pytest

from storetally import analyses, chat, chat_replies, open_questions
from tests.records import ad, day, line, message, make_order, reply, run
from tests.support import collect_sorted_tuples

MARCH_1 = day("2024-03-01")
MARCH_2 = day("2024-03-02")


def test_period_tags_are_extracted_only_from_text(spark, data_dir):
    messages = [message(1, 2024), message(2, "2024"), message(3, "120000원 winter 봄")]
    tags = collect_sorted_tuples(
        chat.message_period_tags(spark, data_dir(chat_messages=messages))
    )
    assert tags == [
        (1, None, None, ""),
        (2, 2024, None, "2024년"),
        (3, 2000, "spring", "2000년 봄"),
    ]


def test_product_question_answers(spark, data_dir):
    questions = ["2024년 겨울 베스트셀러", "베스트셀러", "2020년 베스트셀러"]
    input_dir = data_dir(
        chat_messages=[
            *map(message, (1, 2, 3, 1), questions * 2),
            message(4, questions[1], "stranger"),
        ],
        allowed_users=[("staff",)],
        stored_sales=[
            line("1", "b" * 55, 2, "2024-02-29"),
            line("2", "a" * 56, 2, "2024-12-01", price=7),
            line("3", "b" * 55, 1, "2024-03-01"),
            line("4", "b" * 55, 1, "2023-12-31"),
            line(None, "undated", 9, None),
        ],
    )
    actual = collect_sorted_tuples(
        chat_replies.product_question_answers(spark, input_dir)
    )
    assert {row[6:] for row in actual} == {(2023, 2024)}
    assert [row[:6] for row in actual] == [
        (1, 1, "2024년 겨울", "a" * 55 + "...", 2, 14),
        (1, 2, "2024년 겨울", "b" * 55, 2, 200),
        (2, 1, "", "undated", 9, 900),
        (2, 2, "", "b" * 55, 4, 400),
        (2, 3, "", "a" * 55 + "...", 2, 14),
        (3, 0, "2020년", None, None, None),
    ]


@pytest.fixture
def folder(data_dir):
    questions = [
        ("매출", "2024-01-01"),
        ("어제 매출", "2024-03-02 00:00"),
        ("ROAS", "2024-03-02 15:00"),
        ("캠페인 ROAS", "2024-03-02 14:59"),
        ("매출", "2024-03-03 00:00"),
        ("캠페인", "2024-03-09"),
        ("안녕", "2024-03-09"),
    ]
    return data_dir(
        chat_messages=[
            message(i, text, sent=sent_at)
            for i, (text, sent_at) in enumerate(questions)
        ],
        allowed_users=[("staff",)],
        daily_runs=[
            *(run(run_id, f"2024-02-0{run_id}") for run_id in range(1, 8)),
            run(10, "2024-03-01", ad(100, 8, 300)),
            run(11, "2024-03-02"),
            run(12, "2024-03-01", ad(200), started="2024-03-09"),
        ],
        shop_orders=[
            make_order(1, 100),
            make_order(2, 45),
            make_order(3, 5, fetched="2024-03-02 00:00:01"),
        ],
        ad_campaign_rows=[
            *(
                ad(10 + (seq == 5), 1, 20, seq=seq, run_id=10, campaign_name=f"c{seq}")
                for seq in range(6)
            ),
            ad(0, seq=6, run_id=11),
            ad(7, seq=7, run_id=12),
        ],
    )


def test_revenue_and_ad_question_answers(spark, folder):
    null_shop_metrics = (None,) * 4
    null_ad_metrics = (None,) * 5
    assert collect_sorted_tuples(
        chat_replies.metric_question_answers(spark, folder)
    ) == [
        (0, "shop", "no_data", None, None, None, *null_shop_metrics, *null_ad_metrics),
        (1, "shop", "direct", MARCH_1, 1, False, 2, 145, 72, 1.45, *null_ad_metrics),
        (
            2,
            "ads",
            "direct",
            MARCH_1,
            2,
            True,
            *null_shop_metrics,
            100,
            3,
            8,
            12,
            "양호",
        ),
        (
            3,
            "ads",
            "needs_model",
            MARCH_1,
            1,
            False,
            *null_shop_metrics,
            *null_ad_metrics,
        ),
        (
            4,
            "shop",
            "needs_model",
            MARCH_2,
            1,
            False,
            *null_shop_metrics,
            *null_ad_metrics,
        ),
        (
            5,
            "ads",
            "needs_model",
            MARCH_2,
            7,
            True,
            *null_shop_metrics,
            *null_ad_metrics,
        ),
    ]


def test_model_context_for_open_questions(spark, folder):
    contexts = collect_sorted_tuples(open_questions.chat_model_context(spark, folder))
    march_1_original = (MARCH_1, 100, 3, 8, 12, 2, 145, 72)
    march_1_restated = (MARCH_1, 200, 0, 0, 0, 3, 150, 50)
    march_2_stats, *february_stats = (
        (report_date, *[0] * 7)
        for report_date in (MARCH_2, *(day(f"2024-02-0{n}") for n in range(7, 1, -1)))
    )
    top_campaigns = [("c5", 11, 1.82, 1), *((f"c{seq}", 10, 2, 1) for seq in range(4))]
    assert contexts == [
        (
            3,
            "ads",
            "2024-02-02 ~ 2024-03-01 (7일간)",
            [march_1_original, *february_stats],
            MARCH_1,
            top_campaigns,
        ),
        (4, "shop", "2024-02-03 ~ 2024-03-02 (7일간)", [march_1_original], None, []),
        (
            5,
            "ads",
            "2024-02-03 ~ 2024-03-02 (7일간)",
            [march_2_stats, march_1_restated, *february_stats[:5]],
            MARCH_1,
            [("", 7, 0, 0)],
        ),
        (6, "free_form", "2024-03-02 하루", [march_2_stats], None, []),
    ]


def test_analysis_items(spark, data_dir):
    briefing = {
        "weekly_trends": [
            {"rank": 9, "title": "t", "description": "d"},
            {"rank": 9},
            None,
        ],
        "action_items": [{"action": "act"}],
        "optimization_suggestions": ["same", "same", None],
    }
    replies = [
        reply(1, "2024-03-01", {"optimization_suggestions": ["replaced"]}),
        reply(2, "2024-03-01", briefing),
        reply(
            3,
            "2024-03-01",
            {"benchmark_products": [{"name": "hat", "reason": "cheap"}]},
            "rival",
        ),
        reply(4, "2024-03-02", {"weekly_trends": []}),
    ]
    actual = collect_sorted_tuples(
        analyses.analysis_items(spark, data_dir(model_replies=replies))
    )
    assert actual == [
        (MARCH_1, "", "action", 1, None, "act", ""),
        (MARCH_1, "", "suggestion", 1, 1, "same", ""),
        (MARCH_1, "", "suggestion", 2, 2, "same", ""),
        (MARCH_1, "", "suggestion", 3, 3, "", ""),
        (MARCH_1, "", "trend", 1, 9, "t", "d"),
        (MARCH_1, "", "trend", 2, 9, "", ""),
        (MARCH_1, "", "trend", 3, None, "", ""),
        (MARCH_1, "rival", "benchmark", 1, 1, "hat", "cheap"),
    ]

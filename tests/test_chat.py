"""Tests for routing and answering chat questions. All messages and user IDs are synthetic."""

import random
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from storetally import chat
from storetally.analyses import upsert_briefing_analyses
from storetally.briefing import LanguageModel
from storetally.chat import route_chat
from storetally.chat_replies import answer_chat, answer_questions
from storetally.daily import DailySources, run_daily, upsert_daily_stats
from storetally.inputs import stream_files, table_schema, with_current_run
from storetally.orders import refresh_backlog
from storetally.sales import overwrite_product_sales, refresh_sales
from storetally.streaming import start_chat_answers_stream
from tests.records import (
    ad,
    at,
    item,
    line,
    listing,
    message,
    make_oms_order,
    make_order,
    reply,
    run,
)
from tests.shop import ShopDataset
from tests.support import make_arrow_table, collect_sorted_tuples, write_tables


def test_malformed_payloads_fall_back_to_defaults(rows):
    cases = {
        '{"userRequest": {"utterance": " \\uc548\\n", "user": {"id": " u "}}}': (
            "안",
            " u ",
        ),
        '{"userRequest": {"utterance": 2024, "user": {"id": "u"}}}': ("", "u"),
        '{"userRequest": {"user": "u", "utterance": "2024"}}': ("2024", "unknown"),
        '{"userRequest": {"utterance": true, "user": {"id": 1.5}}}': ("", "unknown"),
        '{"userRequest": {"utterance": {"a": "b"}, "user": {"id": null}}}': (
            "",
            "unknown",
        ),
        '{"userRequest": {"utterance": ["hi"], "user": {"id": 7}}}': ("", "unknown"),
        '{"userRequest": {"utterance": "hi", "user": {"id": "u"}}} trailing': (
            "",
            "unknown",
        ),
        '{"userRequest": {"utterance": "hi", "user": {"id": "u"}}': ("", "unknown"),
        '[{"userRequest": {"utterance": "hi"}}]': ("", "unknown"),
        None: ("", "unknown"),
    }
    messages_df = rows(
        "chat_messages",
        *((i, at("2024-01-01"), payload) for i, payload in enumerate(cases)),
    )
    actual = collect_sorted_tuples(
        chat.extract_messages(messages_df), "message_id", "utterance", "user_id"
    )
    assert [row[1:] for row in actual] == list(cases.values())


MESSAGES = [
    message(1, "매출"),
    message(1, "매출"),
    message(2, " "),
    message(3, "price?", "stranger"),
    message(4, "", ""),
]


def test_routing_applies_custom_rules_and_logs_blocked_senders(
    spark, data_dir, warehouse
):
    input_dir = data_dir(
        chat_messages=MESSAGES, allowed_users=[(" staff\t",), ("staff",), ("",)]
    )
    routed_df = route_chat(
        ShopDataset(spark, input_dir, intent_rules={"pricing": ["price"]}).questions,
        warehouse,
    )
    assert collect_sorted_tuples(routed_df, "message_id", "route", "intent") == [
        (1, "answer", "free_form"),
        (2, "empty", "free_form"),
        (3, "blocked", "pricing"),
        (4, "blocked", "free_form"),
    ]
    assert collect_sorted_tuples(
        warehouse["blocked_senders"].read(), "user_id", "messages"
    ) == [("", 1), ("stranger", 1)]


def test_empty_allowlist_routes_all_messages_to_setup(rows):
    routed_df = chat.routed_questions(
        rows("chat_messages", *MESSAGES), rows("allowed_users", (" ",))
    )
    assert collect_sorted_tuples(routed_df, "route") == [("setup",)] * 4


def test_with_current_run_matches_brute_force_search(rows):
    rng = random.Random(4)

    def random_timestamp(low, high):
        return at("2024-03-01") + timedelta(hours=6 * rng.randrange(low, high))

    runs = [
        {
            **run(i, f"2024-02-{rng.randrange(10, 29)}"),
            "started_at": random_timestamp(0, 40),
        }
        for i in range(30)
    ]
    events = [(event_id, random_timestamp(-8, 60)) for event_id in range(300)]

    def find_current_run_id(ts):
        started_runs = [
            (record["report_date"], record["run_id"])
            for record in runs
            if record["started_at"] <= ts
        ]
        return max(started_runs)[1] if started_runs else None

    actual_df = with_current_run(
        rows("id: int, sent: timestamp", *events), rows("daily_runs", *runs), "sent"
    )
    assert collect_sorted_tuples(actual_df, "id", "run_id") == [
        (event_id, find_current_run_id(ts)) for event_id, ts in events
    ]


@pytest.fixture
def shop(spark, data_dir):
    texts = [
        "어제 매출",
        "ROAS",
        "캠페인 어때",
        "2024년 봄 베스트셀러",
        "2020년 베스트셀러",
        "배송대기",
        "재고",
    ]
    texts += ["경쟁사 rival", "브리핑", "안녕", ""]
    early = message(20, "매출", sent="2024-03-01")
    late = message(21, "매출", sent="2024-03-04")
    input_dir = data_dir(
        chat_messages=[
            *(message(i, text) for i, text in enumerate(texts)),
            early,
            late,
            message(22, "매출", "stranger"),
        ],
        allowed_users=[("staff",)],
        daily_runs=[
            run(0, "2024-01-15", ad(555)),
            run(1, "2024-03-01", ad(1000, 2, 1500)),
            run(2, "2024-02-29", ad(777), started="2024-03-09"),
        ],
        shop_orders=[make_order(1, 12_345), make_order(2, 5, fetched="2024-03-03")],
        ad_campaign_rows=[ad(600, seq=1, run_id=1, campaign_name="봄맞이")],
        stored_sales=[line("1", "tee", 1_200), line("2", "coat", 9_999, "2023-01-01")],
        oms_orders=[make_oms_order(1, "1", item("cap [AB1]", 3), item("cap [AB2]"))],
        competitor_listings=[listing(0, "rival", "hat")],
        model_replies=[reply(1, "2024-03-01", {"overall_assessment": "길다" * 600})],
    )
    return ShopDataset(spark, input_dir)


def test_each_intent_returns_expected_reply(shop, warehouse):
    expected = {
        0: ("direct", "매출 12,345원"),
        1: ("direct", "ROAS 1.5x (주의)"),
        2: ("needs_model", "봄맞이 / 600원"),
        3: ("direct", "(판매 기록 2023~2024년)\n1. tee (1,200개, 120,000원)"),
        4: ("no_data", "2020년"),
        5: ("direct", "1건 (품목 2개)\n1. cap 4개"),
        6: ("direct", "재고"),
        7: ("needs_model", "2024-01-15 rival 인기 상품\n1. hat / 1,000원"),
        8: ("direct", "총평: 길다"),
        9: ("needs_model", "광고비 1,000원"),
        10: ("direct", "적어 주세요"),
        20: ("no_data", "없습니다"),
        21: ("direct", "3일 전"),
    }
    replies_df = answer_chat(shop.spark, shop.data_dir, warehouse, as_asked=True)
    replies = {row.message_id: row for row in replies_df.collect()}
    assert set(replies) == set(expected)
    for message_id, (outcome, substring) in expected.items():
        assert (
            replies[message_id].outcome == outcome
            and substring in replies[message_id].reply
        )
    assert len(replies[8].reply) == 950 and replies[8].reply.endswith("...")
    assert (
        "555" in replies[2].reply
        and "777" not in replies[2].reply
        and "일 전" not in replies[0].reply
    )


def test_open_questions_use_model_and_fall_back_to_metrics_on_failure(shop, warehouse):
    def echo_question(prompt):
        if "rival" in prompt:
            raise TimeoutError
        return prompt.rpartition("Question: ")[2]

    replies_df = answer_chat(
        shop.spark,
        shop.data_dir,
        warehouse,
        LanguageModel(echo_question, attempts=1),
        as_asked=True,
    )
    assert collect_sorted_tuples(
        replies_df.filter(col("outcome") == "model"), "message_id", "reply"
    ) == [(2, "캠페인 어때"), (9, "안녕")]
    assert collect_sorted_tuples(
        replies_df.filter(col("outcome") == "needs_model"), "message_id"
    ) == [(7,)]
    assert replies_df.count() == 13


def test_duplicate_questions_call_model_once(shop, warehouse):
    unique_reply_model = LanguageModel(lambda _: uuid4().hex)
    upsert_daily_stats(shop.daily_stats, warehouse)
    replies_df = answer_questions(
        warehouse, ["안녕", " 안녕", "뭐해"], at("2024-03-02 03:00"), unique_reply_model
    )
    (_, first), (_, repeated), (_, other) = collect_sorted_tuples(
        replies_df, "message_id", "reply"
    )
    assert first == repeated != other


def test_model_context_is_not_truncated_to_reply_limit(spark, data_dir, warehouse):
    input_dir = data_dir(
        chat_messages=[message(1, "경쟁사 어때")],
        allowed_users=[("staff",)],
        daily_runs=[run(1, "2024-03-01")],
        competitor_listings=[listing(1, f"brand{i:03}", "hat") for i in range(600)],
    )
    counting_model = LanguageModel(
        lambda prompt: f"{prompt.count('1위 hat')} " + "곳" * 2_000
    )
    ((text,),) = collect_sorted_tuples(
        answer_chat(spark, input_dir, warehouse, counting_model, as_asked=True), "reply"
    )
    assert text.startswith("600 곳") and len(text) == 950


def test_competitor_reply_uses_mentioned_brand_as_of_message_time(
    spark, data_dir, warehouse
):
    questions = [
        "경쟁사 ALPHA는?",
        "경쟁사 어때",
        "경쟁사 alpha랑 zeta",
        "경쟁사 newcomer",
        "경쟁사 Q",
    ]
    input_dir = data_dir(
        chat_messages=[
            *map(message, range(5), questions),
            message(5, questions[0], sent="2024-03-20"),
        ],
        allowed_users=[("staff",)],
        daily_runs=[
            run(0, "2024-02-01"),
            run(1, "2024-03-01"),
            run(2, "2024-03-01", started="2024-03-20"),
        ],
        competitor_listings=[
            listing(0, "q", "sock"),
            *(
                listing(1, brand, product)
                for brand, product in (
                    ("alpha", "hat"),
                    ("alpha", "hat"),
                    ("zeta", "bag"),
                )
            ),
            *(listing(2, brand, "later") for brand in ("alpha", "newcomer")),
        ],
    )

    def format_listing(report_date: str, brand: str, product: str) -> str:
        return f"{report_date} {brand} 인기 상품\n1. {product} / 1,000원 / 리뷰 0개 (0.0점)"

    replies_df = answer_chat(spark, input_dir, warehouse, as_asked=True)
    assert [
        text for _, text in collect_sorted_tuples(replies_df, "message_id", "reply")
    ] == [
        format_listing("2024-03-01", "alpha", "hat"),
        "2024-03-01 경쟁사 2곳\nalpha · 1위 hat\nzeta · 1위 bag",
        f"{format_listing('2024-03-01', 'alpha', 'hat')}\n\n{format_listing('2024-03-01', 'zeta', 'bag')}",
        "이 질문에 답할 데이터가 아직 없습니다.",
        f"※ 30일 전(2024-02-01) 자료입니다.\n{format_listing('2024-02-01', 'q', 'sock')}",
        f"※ 19일 전(2024-03-01) 자료입니다.\n{format_listing('2024-03-01', 'alpha', 'later')}",
    ]


def test_stream_uses_latest_tables_and_answers_each_message_once(
    spark, shop, rows, warehouse, tmp_path
):
    run_daily(DailySources.read(spark, shop.data_dir), warehouse)
    overwrite_product_sales(shop.table("stored_sales"), warehouse)
    (landing_dir := tmp_path / "landing").mkdir()
    texts = ["베스트셀러", "브리핑", "배송대기"]

    def process_messages(*messages: dict) -> None:
        pq.write_table(
            make_arrow_table("chat_messages", messages),
            landing_dir / f"{uuid4().hex}.parquet",
        )
        stream_df = stream_files(spark, str(landing_dir), table_schema("chat_messages"))
        start_chat_answers_stream(
            stream_df, shop.table("allowed_users"), warehouse
        ).awaitTermination()

    ignored_messages = message(8, ""), message(9, "hi", "stranger")
    process_messages(
        *(message(i, text, sent="2020-01-01") for i, text in enumerate(texts)),
        *ignored_messages,
    )
    refresh_sales(
        rows(
            "oms_orders", make_oms_order(1, "1", item("tee", 20_000), on="2024-03-01")
        ),
        warehouse,
    )
    upsert_briefing_analyses(
        rows(
            "model_replies", reply(2, "2024-03-05", {"overall_assessment": "새 총평"})
        ),
        warehouse,
    )
    refresh_backlog(shop.table("oms_orders"), warehouse)
    process_messages(
        *map(message, range(6), texts * 2), message(6, "경쟁사", sent="2030-01-01")
    )

    answers_df = warehouse["chat_answers"].read()
    assert collect_sorted_tuples(
        answers_df,
        "message_id",
        "outcome",
        "shop_revenue",
        "ad_roas",
        "assessment",
        "ranking",
    ) == [
        (0, "direct", None, None, None, [("coat", 9_999), ("tee", 1_200)]),
        (1, "direct", 12_350, 1.5, "길다" * 600, []),
        (2, "direct", None, None, None, []),
        (3, "direct", None, None, None, [("tee", 20_000), ("coat", 9_999)]),
        (4, "direct", 12_350, 1.5, "새 총평", []),
        (5, "direct", None, None, None, [("cap", 4)]),
        (6, "needs_model", None, None, None, []),
    ]
    assert collect_sorted_tuples(
        answers_df.filter(col("message_id") == 6), "reply"
    ) == [("2024-01-15 경쟁사 1곳\nrival · 1위 hat",)]


def test_many_questions_about_many_brands_stay_within_broadcast_limit(
    spark, data_dir, rows, warehouse, configure, tmp_path
):
    # Duplicating the overview for each question would take 200 MB in memory, but only a few kilobytes on disk.
    brands = [f"brand{i:03}" for i in range(100)]
    product = "hat " * 250
    num_questions = 2_000
    listings = [listing(1, brand, product) for brand in brands]
    input_dir = data_dir(
        daily_runs=[run(1, "2024-03-01")], competitor_listings=listings
    )
    run_daily(DailySources.read(spark, input_dir), warehouse)
    questions = [
        message(message_id, "경쟁사 어때") for message_id in range(num_questions)
    ]
    landing_dir = write_tables(tmp_path / "landing", {"chat_messages": questions})

    configure("spark.sql.maxBroadcastTableSize", "100MB")
    stream_df = stream_files(spark, landing_dir, table_schema("chat_messages"))
    start_chat_answers_stream(
        stream_df, rows("allowed_users", ("staff",)), warehouse
    ).awaitTermination()

    overview = "\n".join(
        ["2024-03-01 경쟁사 100곳", *(f"{brand} · 1위 {product}" for brand in brands)]
    )
    expected = [
        (message_id, overview[:947] + "...") for message_id in range(num_questions)
    ]
    assert (
        collect_sorted_tuples(warehouse["chat_answers"].read(), "message_id", "reply")
        == expected
    )


def test_brand_names_match_as_substrings_of_question(
    spark, data_dir, warehouse, as_if_large
):
    brands = [
        "ab",
        "aba",
        " ABA ",
        "abab_1",
        "abab_12",
        "a.b",
        "b\na",
        "🔥a",
        "?a",
        "가",
        " ",
    ]
    texts = [
        "ababab_12",
        "ABAB_1 abab_1",
        "a.b",
        "axb 가",
        "b\na",
        "🔥🔥a",
        "가" * 5_000 + "ab",
    ]
    input_dir = data_dir(
        chat_messages=[message(i, f"경쟁사 {text}") for i, text in enumerate(texts)],
        allowed_users=[("staff",)],
        daily_runs=[run(1, "2024-03-01")],
        competitor_listings=[listing(1, brand, "hat") for brand in brands],
    )

    def build_expected_reply(text: str) -> str:
        matched_brands = [
            brand
            for brand in brands
            if brand.strip() and brand.strip().lower() in text.lower()
        ]
        matched_brands.sort(key=lambda brand: (-len(brand), brand))
        return "\n\n".join(
            f"2024-03-01 {brand} 인기 상품\n1. hat / 1,000원 / 리뷰 0개 (0.0점)"
            for brand in matched_brands
        )

    replies_df = answer_chat(spark, input_dir, warehouse, as_asked=True)
    assert collect_sorted_tuples(replies_df, "message_id", "reply") == list(
        enumerate(map(build_expected_reply, texts))
    )

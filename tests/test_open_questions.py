"""Test contexts, prompts and answers for open-ended questions, using synthetic messages and stub models."""

import json
import random
from datetime import timedelta

from storetally.briefing import LanguageModel
from storetally.open_questions import (
    PromptRunResult,
    ask_open_questions,
    chat_model_context,
    chat_model_prompts,
    load_open_answers,
    store_contexts,
)
from tests.records import ad, at, message, run
from tests.support import collect_sorted_tuples


def test_contexts_match_replay_of_out_of_order_runs(spark, data_dir):
    rng = random.Random(3)

    def make_timestamp(hour: int) -> str:
        return f"{at('2024-04-01') + timedelta(hours=hour):%Y-%m-%d %H:%M}"

    runs = [
        run(
            n,
            f"2024-03-{rng.randint(1, 20):02}",
            ad(n + 1),
            make_timestamp(rng.randint(1, 40)),
        )
        for n in range(70)
    ]
    campaign_run_ids = set(rng.sample(range(70), 20))
    input_dir = data_dir(
        daily_runs=runs,
        ad_campaign_rows=[
            ad(5, seq=n, run_id=n, campaign_name=f"of run {n}")
            for n in campaign_run_ids
        ],
        chat_messages=[
            message(hour, "캠페인 어때", sent=make_timestamp(hour))
            for hour in range(42)
        ],
        allowed_users=[("staff",)],
    )

    expected = []
    for hour in range(42):
        latest_run_by_date = {
            entry["report_date"]: entry["run_id"]
            for entry in runs
            if entry["started_at"] <= at(make_timestamp(hour))
        }
        visible_run_ids = [
            run_id for _, run_id in sorted(latest_run_by_date.items(), reverse=True)
        ]
        latest_campaigns = [
            f"of run {run_id}"
            for run_id in visible_run_ids
            if run_id in campaign_run_ids
        ][:1]
        expected += (
            [(hour, [run_id + 1 for run_id in visible_run_ids[:7]], latest_campaigns)]
            if visible_run_ids
            else []
        )
    actual = collect_sorted_tuples(
        chat_model_context(spark, input_dir),
        "message_id",
        "days.spend",
        "campaigns.campaign_name",
    )
    assert sorted(actual) == expected


def test_prompts_are_not_truncated_and_are_retried_until_answered(
    spark, data_dir, warehouse
):
    long_name = "봄" * 2_000
    input_dir = data_dir(
        daily_runs=[run(1, "2024-03-01", ad(100))],
        ad_campaign_rows=[ad(5, seq=1, run_id=1, campaign_name=long_name)],
        chat_messages=[
            *map(message, range(4), ["캠페인 어때", "캠페인 어때", "안녕", "광고 ROAS"])
        ],
        allowed_users=[("staff",)],
    )
    (_, _, prompt), _ = calls = collect_sorted_tuples(
        chat_model_prompts(spark, input_dir), "first_message_id", "questions", "prompt"
    )
    assert [call[:2] for call in calls] == [(0, 2), (2, 1)]
    context = json.loads(prompt.split("\n\n")[1])
    assert (context["days"][0]["spend"], context["campaigns"][0]["campaign_name"]) == (
        100,
        long_name,
    )

    def reply_or_time_out(prompt: str) -> str:
        if prompt.endswith("안녕"):
            raise TimeoutError("slow")
        return " first "

    store_contexts(spark, input_dir, warehouse)
    assert ask_open_questions(
        warehouse, LanguageModel(reply_or_time_out, attempts=1)
    ) == PromptRunResult(asked=2, failed=1)
    assert collect_sorted_tuples(load_open_answers(warehouse))[2] == (
        2,
        "free_form",
        None,
        "TimeoutError: slow",
    )
    assert ask_open_questions(
        warehouse, LanguageModel(lambda _: "second")
    ) == PromptRunResult(asked=1, failed=0)
    assert ask_open_questions(
        warehouse, LanguageModel(lambda _: "third")
    ) == PromptRunResult(asked=0, failed=0)
    assert collect_sorted_tuples(
        load_open_answers(warehouse), "message_id", "reply"
    ) == [(0, "first"), (1, "first"), (2, "second")]

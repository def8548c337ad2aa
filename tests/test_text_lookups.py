"""Test the customer index, keyword rules and reply salvage against brute-force reference implementations."""

import json
from random import Random

import pyarrow.parquet as pq
import pytest

from storetally import keyword_rules
from storetally.chat import INTENT_RULES
from storetally.customer_index import CustomerIndex
from storetally.keyword_rules import label_by_keywords
from storetally.salvage import (
    model_reply_salvage,
    salvage_replies,
    store_salvaged_analyses,
)
from tests.records import reply
from tests.shop import ShopDataset
from tests.support import get_physical_plan, collect_sorted_tuples

CUSTOMERS_SCHEMA = (
    "cust_key: string, name: string, email: string, phone: string, total_amount: bigint"
)
RULES_SCHEMA = "keyword: string, priority: int, label: string"


def make_random_text(rng: Random, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def test_customer_index_matches_full_scan(rows, warehouse, as_if_large):
    rng = Random(2)
    contacts = [
        [
            make_random_text(rng, alphabet, 12)
            for alphabet in ("김Ab🔥\n", "aB%_.", "01A")
        ]
        for _ in range(700)
    ]
    customers = [(f"c{i}", *contact, i % 5) for i, contact in enumerate(contacts)]
    texts = {
        make_random_text(rng, alphabet, 9)
        for alphabet in ("김aB🔥\n", "Ab%_.", "01", "0Aa?")
        for _ in range(200)
    }
    CustomerIndex.build(
        rows(CUSTOMERS_SCHEMA, *customers), warehouse, split_customers=50
    )
    index = CustomerIndex.stored(warehouse)

    def brute_force_search(search_texts):
        return sorted(
            (text, key)
            for text in filter(None, search_texts)
            for key, name, email, phone, _ in customers
            if any(
                text.lower() in field for field in (name.lower(), email.lower(), phone)
            )
        )

    searches_df = rows(
        "search_text: string", *((text,) for text in [*texts, *texts, None])
    )
    assert collect_sorted_tuples(
        index.matches(searches_df), "search_text", "cust_key"
    ) == brute_force_search(texts)
    assert (
        len(
            collect_sorted_tuples(
                index.postings.filter("gram = 'a'").select("split").distinct()
            )
        )
        > 3
    )

    small_search_df = index.matches(rows("search_text: string", ("00110",), ("B",)))
    assert collect_sorted_tuples(
        small_search_df, "search_text", "cust_key"
    ) == brute_force_search(["00110", "B"]) and "In(gram" in get_physical_plan(
        small_search_df
    )


@pytest.mark.parametrize("automaton_bytes", [keyword_rules.AUTOMATON_BYTES, 2**21])
def test_large_rule_set_matches_brute_force_labels(rows, monkeypatch, automaton_bytes):
    monkeypatch.setattr(keyword_rules, "BLOCK_BYTES", 50_000)
    rng, alphabet = Random(3), "티셔츠aA🔥\0."
    rules = [
        (make_random_text(rng, alphabet, 9), rng.choice([1, 2, None]), f"rule {n}")
        for n in range(20_000)
    ]
    texts = [
        None,
        "",
        *(make_random_text(rng, alphabet, 30) for _ in range(200)),
        "".join(rng.choices(alphabet, k=9_000)),
    ]
    labels = {}
    for keyword, _, label in sorted(
        rules, key=lambda rule: (rule[1] or 3, rule[0], rule[2])
    ):
        labels.setdefault(keyword, label)
    assert len(labels) > 10_000

    def brute_force_label(text):
        matches = [keyword for keyword in labels if keyword and keyword in (text or "")]
        return matches, labels[matches[0]] if matches else None

    questions_df = rows("n: int, text: string", *enumerate(texts))
    labelled_df = label_by_keywords(
        questions_df,
        rows(RULES_SCHEMA, *rules, (None, 0, "never")),
        "text",
        automaton_bytes,
    )
    assert collect_sorted_tuples(labelled_df, "n", "keywords", "label") == [
        (n, *brute_force_label(text)) for n, text in enumerate(texts)
    ]
    assert len(get_physical_plan(labelled_df)) < 6_000


def test_rule_table_labels_match_builtin_intents(spark, rows, sample_dir):
    rules = [
        (keyword, priority, intent)
        for priority, (intent, keywords) in enumerate(INTENT_RULES.items())
        for keyword in keywords
    ]
    labelled_df = label_by_keywords(
        ShopDataset(spark, sample_dir).questions, rows(RULES_SCHEMA, *rules)
    )
    assert set(collect_sorted_tuples(labelled_df, "intent", "label")) == {
        ("free_form", None),
        *zip(INTENT_RULES, INTENT_RULES),
    }


def brute_force_salvage(text: str | None) -> tuple[str, str | None]:
    """Return (status, document) for the longest candidate prefix that json.loads accepts once its brackets are closed."""

    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    text = "".join((text or "").partition("{")[1:])
    candidates = []
    closers = ""
    in_string = False
    escaped = False
    for end, char in enumerate(text, 1):
        in_string = in_string ^ (char == '"' and not escaped)
        escaped = char == "\\" and not escaped
        if not in_string:
            closers = {
                "{": "}" + closers,
                "[": "]" + closers,
                "}": closers[1:],
                "]": closers[1:],
            }.get(char, closers)
            if (
                char in '"}]el'
                or char.isdigit()
                and text[end : end + 1] in [*" \t\r\n,", closers[0]]
            ):
                candidates.append((end, closers))
            if not closers:
                break
    for end, closers in reversed(candidates):
        if is_valid_json(text[:end] + closers):
            return "salvaged" if closers else "whole", text[:end] + closers
    return "failed", None


def test_salvage_keeps_complete_values_from_truncated_or_corrupt_replies(rows):
    # Synthetic reply, deliberately truncated and corrupted below.
    full_reply = r'Sure: {"a": [1, "x]\"🔥\\", -2.5e+3 ,{}],"a":{"b":[[],null,true, 0]} , "é":10} {"more": 1}'
    texts = [full_reply[:end] for end in range(len(full_reply) + 1)]
    texts += [
        full_reply[:i] + replacement + full_reply[i + 1 :]
        for i in range(len(full_reply))
        for replacement in '{}[],:"\n0\\'
    ]
    texts += [
        None,
        '{"a":NaN}',
        '{"a":"' + "\\n" * 100_000 + '"',
        '{"a":' + "[" * 300 + "1,",
    ]
    salvaged_df = salvage_replies(
        rows("reply_id: int, reply: string", *enumerate(texts))
    )
    assert collect_sorted_tuples(salvaged_df, "reply_id", "status", "document") == [
        (n, *brute_force_salvage(text)) for n, text in enumerate(texts)
    ]
    assert brute_force_salvage('{"a":[1,"x]",2') == ("salvaged", '{"a":[1,"x]"]}')


def test_salvage_matches_brute_force_on_sample_replies(spark, sample_dir):
    replies = pq.read_table(f"{sample_dir}/model_replies.parquet").to_pylist()
    expected = sorted(
        (row["reply_id"], row["kind"], *brute_force_salvage(row["reply"]))
        for row in replies
    )
    assert collect_sorted_tuples(model_reply_salvage(spark, sample_dir)) == expected


def test_truncated_briefing_is_salvaged_and_stored(rows, warehouse):
    truncated_reply = reply(
        1,
        "2024-03-01",
        '```json\n{"overall_assessment": "good", "optimization_suggestions": ["one", "tw',
    )
    assert store_salvaged_analyses(
        rows("model_replies", truncated_reply), warehouse
    ) == {"salvaged": 1}
    stored_df = warehouse["briefing_analysis"].read()
    assert collect_sorted_tuples(
        stored_df, "overall_assessment", "optimization_suggestions"
    ) == [("good", '["one"]')]

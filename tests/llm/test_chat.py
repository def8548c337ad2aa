"""Tests for chat layout mapping and formatting. All conversations are synthetic."""

import hashlib
import json

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from storetally.llm.chat_format import (
    CONVERSATION_DIGESTS_SQL,
    Layout,
    Template,
    TurnMapping,
    canonical_turns,
    conversation_digests,
    format_conversations,
    map_records,
    read_back,
)
from tests.llm.texts import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

RECORDS_SCHEMA = "conv_id: bigint, record: string"
CONVERSATIONS_SCHEMA = "conv_id: bigint, turn: bigint, role: string, text: string"

TEXT_FRAGMENTS = [
    "\\",
    "0",
    "2",
    "<turn>",
    "<says>",
    "</turn>",
    "</tu",
    "rn>",
    "\n",
    "🔥",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        )
    )
)
def test_template_round_trips_and_masks_only_assistant_turns(turns):
    template = Template()
    text, spans = template.render(turns)
    assert template.parse(text) == turns and all(
        text.count(marker) == len(turns) for marker in template.markers
    )
    masked_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert masked_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("closing", ["", "<turn>", "\\end", "1st", "##", "turn", "|<"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        Template(closing=closing)


def test_layouts_map_to_same_canonical_turns(rows):
    user_msg = {"role": "user", "content": "Sum up\n\nthis"}
    assistant_msg = {"role": "assistant", "content": [{"text": "4"}]}
    sharegpt_msgs = [
        {"from": "human", "value": user_msg["content"]},
        {"from": "gpt", "value": 4},
    ]
    records = [
        {
            "messages": [
                {"role": "system", "content": "Be brief"},
                user_msg,
                assistant_msg,
            ]
        },
        {"system": "Be brief", "messages": [user_msg, assistant_msg], "id": 3},
        {"system": "Be brief", "conversations": sharegpt_msgs},
        {"system": "Be brief", "instruction": "Sum up", "input": "this", "output": "4"},
        {
            "output": "4",
            "input": "",
            "instruction": user_msg["content"],
            "system": "Be brief",
        },
        {"system": "Be brief", "prompt": user_msg["content"], "completion": "4"},
    ]
    mapped_df = map_records(
        with_conflicting_columns(
            rows(RECORDS_SCHEMA, *enumerate(map(json.dumps, records)))
        )
    )
    turns = [("system", "Be brief"), ("user", user_msg["content"]), ("assistant", "4")]
    assert collect_sorted_tuples(canonical_turns(mapped_df)) == [
        (conv_id, 0, i, *turn) for conv_id in range(6) for i, turn in enumerate(turns)
    ]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_tuples(mapped_df, "conv_id", "fingerprint")
    ]
    assert len(set(fingerprints)) == 5 and fingerprints[3] == fingerprints[4]


def test_unknown_records_are_kept_unmapped_until_fingerprint_is_pinned(rows):
    records_df = rows(
        RECORDS_SCHEMA,
        (1, '{"qa": {"q": "Why?"}}'),
        (2, None),
        (3, "{cut"),
        (4, "[" * 100_000),
    )
    mapped_rows = collect_sorted_tuples(
        map_records(records_df), "conv_id", "fingerprint", "layout", "turns"
    )
    assert [row[2:] for row in mapped_rows] == [(None, [])] * 4
    pinned_layouts = {
        mapped_rows[0][1]: Layout("nested", (), (TurnMapping(("qa.q",), "user"),))
    }
    assert collect_sorted_tuples(
        canonical_turns(map_records(records_df, pinned=pinned_layouts))
    ) == [(1, 0, 0, "user", "Why?")]


def test_long_conversation_is_split_into_parts_losslessly(rows, as_if_large):
    turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(25)] + [
        ("user", "unnumbered")
    ] * 12
    records = [(7, n if n < 25 else None, *turn, 0) for n, turn in enumerate(turns)]
    parts_df = format_conversations(
        rows(f"{CONVERSATIONS_SCHEMA}, place: int", *reversed(records)),
        turns_per_part=10,
    )
    texts = [
        row.text
        for row in parts_df.orderBy(
            parts_df["block"].asc_nulls_last(), "part"
        ).collect()
    ]
    assert len(texts) == 5 and "".join(texts) == Template().render(turns)[0]
    digest = hashlib.sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    ).hexdigest()
    assert collect_sorted_tuples(read_back(parts_df), "n_turns", "turns_sha256") == [
        (37, digest)
    ]


def test_only_single_row_conversations_are_marked_whole(rows, as_if_large):
    turn_numbers = {
        1: [0, 1, 3],
        2: [0, 4],
        3: [0, None],
        4: [-1, 0],
        5: [0, 0, 0, 1, 2],
        6: [0, 1, 2, 3],
        None: [0, 9],
    }
    records = [
        (conv_id, turn, "user", "hello", 0)
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    parts_df = format_conversations(
        rows(f"{CONVERSATIONS_SCHEMA}, place: int", *records), turns_per_part=4
    )
    assert collect_sorted_tuples(parts_df.filter(col("whole")), "conv_id") == [
        (1,),
        (6,),
    ]
    turn_counts = collect_sorted_tuples(read_back(parts_df), "conv_id", "n_turns")
    assert turn_counts == [
        (conv_id, len(turn_numbers[conv_id])) for conv_id in (None, *range(1, 7))
    ]


def test_sample_with_edge_cases_matches_reference_sql(spark, rows, sample_dir):
    edge_case_rows = [
        (-1, 1, "assistant", "b \\ </turn><turn>user<says>"),
        (-1, None, "assistant", "last"),
        (-1, 1, "assistant", "a tie"),
        (-1, 0, None, None),
        *[(-2, 0, "assistant", "twice")] * 2,
        (-3, -5, "assistant", LONG_TEXT),
        (-3, 2**40, "user", "\0\x7f\u2028🔥"),
        (None, 0, "assistant", ""),
    ]
    conversations_df = spark.read.parquet(f"{sample_dir}/conversations.parquet").union(
        rows(CONVERSATIONS_SCHEMA, *edge_case_rows)
    )
    connection = duckdb.connect().register("conversations", conversations_df.toArrow())
    expected = connection.sql(CONVERSATION_DIGESTS_SQL).to_arrow_table()
    assert_same_rows(
        conversation_digests(with_conflicting_columns(conversations_df)), expected
    )


def test_handles_empty_input(rows):
    assert conversation_digests(rows(CONVERSATIONS_SCHEMA)).isEmpty()

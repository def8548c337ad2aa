"""Tests for detecting benchmark contamination in documents. All texts are synthetic."""

import re
from random import Random

import duckdb
import pytest

from storetally.llm import decontamination
from storetally.llm.decontamination import (
    BENCHMARK_CONTAMINATION,
    benchmark_contamination,
    find_contamination,
)
from storetally.storage import materialize
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCS_SCHEMA,
    LONG_TEXT,
    LONG_TEXT_WORD_COUNT,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

parametrize_broadcast_threshold = pytest.mark.parametrize(
    "broadcast_up_to", [10**6, -1]
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination_search(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        length = min(window_size, len(item))
        windows = {
            item[start : start + length] for start in range(len(item) - length + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + length] in windows
        ):
            matched_positions.update(range(start, start + length))
            matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@parametrize_broadcast_threshold
@pytest.mark.parametrize("window, gram", [(10, 5), (6, 1)])
def test_winnowing_finds_all_matches_despite_hash_ties(
    rows, as_if_large, window, gram, broadcast_up_to
):
    rng = Random(window)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAaAbÉé") + rng.choice([" ", ", ", "_", "\0", "\n"])
            for _ in range(n_words)
        )

    items = [
        (n, make_text(n_words))
        for n, n_words in enumerate([0, 3, 7, 9, 10, 11, 30, 30, 60, 60, 60])
    ]
    items += [
        items[-1],
        (None, make_text(20)),
        (50, None),
        (51, "a " * 12),
        (52, "Solo"),
    ]
    docs = [(n, make_text(rng.randrange(150))) for n in range(150)] + [
        (200, "a " * 40),
        (201, "solo"),
        (202, "solos"),
    ]
    docs += [
        (300 + n, f"{make_text(n)}{item}{make_text(n % 2)}")
        for n, (_, item) in enumerate(items)
    ]

    result = find_contamination(
        rows(DOCS_SCHEMA, *docs),
        rows(BENCHMARK_SCHEMA, *items),
        window,
        gram,
        broadcast_up_to,
    )
    result = result.orderBy("doc_id").collect()
    assert len(result) == len(docs)
    for row, (_, doc_text) in zip(result, docs):
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == reference_contamination_search(doc_text, items, window)
        assert (row.n_hit, row.contaminated) == (
            len(matched_positions),
            bool(matched_positions),
        )


@parametrize_broadcast_threshold
def test_handles_edge_cases_without_python_udfs(rows, monkeypatch, broadcast_up_to):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", record_plan_and_materialize)
    benchmark_df = rows(
        BENCHMARK_SCHEMA,
        (1, " ".join(LONG_TEXT.split()[-5000:])),
        (2, prose("twice")),
        (3, prose("no id")),
    )
    docs_df = with_conflicting_columns(rows(DOCS_SCHEMA, *EDGE_CASE_ROWS))
    result_df = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df), broadcast_up_to=broadcast_up_to
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 80, 80, ["3"]),
        *((doc_id, 0, 0, []) for doc_id in (9001, 9002, 9003)),
        *[(9004, 80, 80, ["2"])] * 2,
        (9005, LONG_TEXT_WORD_COUNT, 5000, ["1"]),
        (9006, 3, 0, []),
    ]
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_physical_plan(result_df)])
    )


@parametrize_broadcast_threshold
def test_handles_empty_inputs(rows, broadcast_up_to):
    result_df = find_contamination(
        rows(DOCS_SCHEMA, (1, "a b")),
        rows(BENCHMARK_SCHEMA),
        broadcast_up_to=broadcast_up_to,
    )
    assert collect_sorted_tuples(result_df, "n_words", "contaminated") == [(2, False)]
    assert find_contamination(
        rows(DOCS_SCHEMA),
        rows(BENCHMARK_SCHEMA, (1, "a b")),
        broadcast_up_to=broadcast_up_to,
    ).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)

"""Tests for weighted source mixing. All documents are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from storetally.llm.mixing import (
    apply_mix,
    plan_mix,
    cycle_weights,
    allocate_words,
    source_mix,
    compute_source_targets,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT_WORD_COUNT,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    weights = {"a": 1, "b": 2, "c": 3, None: 1, "e": 0}
    limits = {"a": 900, "b": 210, "c": 30, None: 900, "e": 900}
    assert compute_source_targets(weights, limits, 600) == {
        "a": 180,
        "b": 210,
        "c": 30,
        None: 180,
        "e": 0,
    }
    assert compute_source_targets(weights, limits, 10_000) == limits | {"e": 0}


@pytest.mark.parametrize("max_repeats, pattern_sizes", [(1, [2, 4, 8]), (3, [1, 1, 2])])
@pytest.mark.parametrize("seed", range(12))
def test_allocation_is_min_cost_max_flow(seed, max_repeats, pattern_sizes):
    rng = Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 4
    )
    sizes = {pattern: rng.choice(pattern_sizes) for pattern in patterns}
    quotas = {source: rng.randrange(5) for source in "abc"}

    def evaluate_flow(flow: dict) -> tuple | None:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), words in flow.items():
            outflow[pattern] += words
            inflow[source] += words
        exceeds_capacity = any(
            outflow[pattern] > max_repeats * sizes[pattern] for pattern in sizes
        )
        if exceeds_capacity or any(inflow[name] > quotas[name] for name in inflow):
            return None
        return -inflow.total(), sum(
            words * (words + 1) / sizes[pattern] for pattern, words in outflow.items()
        )

    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    all_flows = (
        dict(zip(arcs, words))
        for words in product(*(range(quotas[source] + 1) for _, source in arcs))
    )
    allocation = allocate_words(sizes, quotas, max_repeats)
    assert evaluate_flow(
        {(pattern, source): allocation[pattern][source] for pattern, source in arcs}
    ) == min(filter(None, map(evaluate_flow, all_flows)))


def test_multi_source_documents_fill_scarce_source_deterministically(rows):
    tag_lists = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "code"],
        ["code"],
        ["unwanted"],
    ]
    schema = "doc_id: bigint, text: string, tags: array<string>"
    docs = rows(
        schema, *((n, "w " * (1 + n % 37), tag_lists[n % 10]) for n in range(3000))
    )
    weights = {"web": 1, "code": 1}
    mix = plan_mix(docs, weights, "tags")
    columns = "doc_id", "size", "sources", "copies"
    plan_rows = collect_sorted_tuples(mix.documents, *columns)

    words_by_source = Counter()
    for _, size, sources, copies in plan_rows:
        words_by_source.update(
            {source: size * copies.count(source) for source in copies}
        )
        assert copies in (
            [["code"], ["code"] * 2] if "code" in sources else [[], ["web"]]
        )
    targets = dict(collect_sorted_tuples(mix.quotas, "source", "target"))
    assert targets.pop("unwanted") == 0 and words_by_source == pytest.approx(
        targets, rel=0.002
    )

    assert (
        collect_sorted_tuples(
            plan_mix(docs.repartition(5), weights, "tags").documents, *columns
        )
        == plan_rows
    )
    assert (
        collect_sorted_tuples(
            plan_mix(docs, weights, "tags", seed=1).documents, *columns
        )
        != plan_rows
    )
    with pytest.raises(ValueError):
        plan_mix(docs, weights, "tags", max_patterns=3)


def test_overlapping_sources_are_capped_by_shared_capacity():
    assert (
        sum(allocate_words({("a", "b"): 10}, {"a": 30, "b": 30}, 3)["a", "b"].values())
        == 30
    )


@pytest.mark.parametrize(
    "share, long_copies, most_short_copies",
    [(0.5, 0, 3), (0.79, 1, 0), (0.9, 1, 1), (1.1, 1, 2), (1.7, 2, 1)],
)
def test_source_reaches_target_with_skewed_document_sizes(
    rows, share, long_copies, most_short_copies
):
    docs = rows(
        DOCS_SCHEMA, (0, "w " * 20_000), *((n, "w " * 100) for n in range(1, 51))
    )
    long_row, *short_rows = collect_sorted_tuples(
        plan_mix(docs, {None: 1}, share=share).documents, "doc_id", "taken"
    )
    assert (long_row[1], max(taken for _, taken in short_rows)) == (
        20_000 * long_copies,
        100 * most_short_copies,
    )
    assert long_row[1] + sum(taken for _, taken in short_rows) == pytest.approx(
        share * 25_000, rel=0.02
    )


def test_handles_edge_case_rows(rows):
    docs = with_conflicting_columns(rows(DOCS_SCHEMA, *EDGE_CASE_ROWS))
    mix = plan_mix(docs, cycle_weights(1, 2, 3))
    size = LONG_TEXT_WORD_COUNT + 80
    assert collect_sorted_tuples(mix.quotas.drop("routed")) == [
        (None, 6, 18.0),
        ("a", 80, 240.0),
        ("b", size, size + 86 - 258.0),
    ]
    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == [*docs.columns, "copy_no", "mix_source"]
    assert collect_sorted_tuples(mixed_df, "doc_id", "copy_no", "mix_source") == [
        *((None, copy_no, "a") for copy_no in range(3)),
        (9004, 0, "b"),
        (9005, 0, "b"),
        *((9006, copy_no, None) for copy_no in range(3)),
    ]
    assert collect_sorted_tuples(
        mix.documents.where(col("size") == 0), "doc_id", "taken"
    ) == [(9001, 0), (9002, 0), (9003, 0)]


def test_handles_empty_input_and_null_text(rows):
    assert plan_mix(rows(DOCS_SCHEMA), {}).documents.isEmpty()
    assert collect_sorted_tuples(
        plan_mix(rows(DOCS_SCHEMA, (1, None)), {None: 1}).documents, "doc_id", "taken"
    ) == [(1, 0)]


def test_sample_data_sources_meet_targets_within_tolerance(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum", "source_size": "first"}
    )
    weights = [1 + i % 3 for i in range(len(sources))]
    assert list(sources.target) == pytest.approx(
        [mix["size"].sum() * weight / sum(weights) for weight in weights]
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.03)
    assert (sources["size"] == sources.source_size).all() and (
        mix.taken / mix["size"]
    ).isin([0, 1, 2, 3]).all()

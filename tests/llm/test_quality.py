"""Tests for the quality rules and classifier. The prose is synthetic, and the junk text is deliberately corrupted."""

import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from storetally.llm import quality
from storetally.llm.quality import (
    RULE_STATISTICS_SQL,
    IsolationForest,
    QualityModel,
    count_statistics,
    document_quality_scores,
    document_rule_verdicts,
    drop_rejected,
    fit_quality_model,
    evaluate_quality_rules,
    score_quality,
)
from storetally.llm.text_blocks import Ragged
from storetally.llm.training import NUM_BINS, ScoreHistogram, sigmoid
from tests.llm.texts import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    LONG_TEXT_WORD_COUNT,
    EDGE_CASE_ROWS,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

# One in five documents is junk, and the first two thirds of the corpus are labelled.
CORPUS = [(n, (prose if n % 5 else junk)(n, 40 + n % 200)) for n in range(300)]
KNOWN_LABELS = [(n, int(n % 5 > 0)) for n in range(200)] + [
    (1, 1),
    (None, 0),
    (201, None),
    (202, 0),
    (202, 1),
]


def counted_plainly(text: str) -> dict[str, int]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if ngram_counts[tuple(words[i : i + 5])] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
    }


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a b ",
    "A",
    "\n",
    "\r",
    "\x0b",
    "\0",
    "\x1c",
    "\xa0",
    "é#",
    "🔥",
    "a a a a a a\n",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_reference_implementation(texts):
    actual = count_statistics(pa.array(texts))
    for i, expected in enumerate(map(counted_plainly, texts)):
        assert {name: actual[name][i] for name in expected} == expected


def test_isolation_forest_detects_seen_and_unseen_outliers():
    rng = np.random.default_rng(0)
    inliers = rng.normal(0.3, 0.05, (2000, 4))
    outliers = np.array([[0.9, 0.9, 0.3, 0.3], [0.3, 0.0, 0.0, 0.8]])
    for points in (inliers, np.vstack([inliers[:200], outliers])):
        forest = IsolationForest.grow(points, 100, 256, seed=0)
        assert forest.anomaly(outliers).min() > np.quantile(
            forest.anomaly(inliers), 0.99
        )
        assert np.median(forest.anomaly(inliers)) < 0.5
    assert (
        IsolationForest.grow(np.ones((50, 2)), 10, 256, 0).anomaly(np.ones((1, 2)))[0]
        <= 0.5
    )


def test_thresholds_meet_constraints_and_platt_scaling_recovers_parameters():
    edges = np.linspace(-8, 8, NUM_BINS + 1)
    probabilities = sigmoid(2 * (edges[:-1] + edges[1:]) / 2 - 1)
    histogram = ScoreHistogram(edges, 100 * probabilities, 100 * (1 - probabilities))
    assert histogram.platt_scaling() == pytest.approx((2, -1), abs=0.01)
    assert histogram.best_threshold() == pytest.approx(0.5, abs=0.01)
    above_threshold = edges[:-1] >= histogram.best_threshold(min_recall=0.999)
    assert (
        0.999
        <= histogram.positives[above_threshold].sum() / histogram.positives.sum()
        < 0.9991
    )
    above_threshold = edges[:-1] >= histogram.best_threshold(max_false_rate=0.001)
    assert (
        0.0009
        < histogram.negatives[above_threshold].sum() / histogram.negatives.sum()
        <= 0.001
    )


def test_rules_reject_unseen_junk_and_handle_edge_case_rows(rows):
    too_short = prose(1, 9)
    make_repetitive_text = "v w x y z {} v w x y z".format
    boundary_rows = [
        (1001, too_short),
        (1002, make_repetitive_text(prose("filler", 40))),
        (1003, make_repetitive_text(prose("", 39))),
    ]
    docs = with_conflicting_columns(
        rows(DOCS_SCHEMA, *CORPUS, *boundary_rows, *EDGE_CASE_ROWS)
    )
    verdicts = evaluate_quality_rules(
        docs, rows(LABELS_SCHEMA, *KNOWN_LABELS)
    ).collect()
    by_id = {row.doc_id: row for row in verdicts}

    assert len(verdicts) == len(CORPUS + boundary_rows + EDGE_CASE_ROWS)
    assert [by_id[n].kept for n in range(300)] == [n % 5 > 0 for n in range(300)]
    assert [by_id[n].base_failed for n in (1001, 1002, 1003)] == [True, False, True]
    assert [row[0] for row in EDGE_CASE_ROWS if by_id[row[0]].kept] == [
        None,
        9004,
        9004,
        9005,
    ]
    assert (by_id[9001].n_words, by_id[9003].word_chars, by_id[9005].n_words) == (
        0,
        0,
        LONG_TEXT_WORD_COUNT,
    )


@pytest.mark.parametrize("good_labels", [19, 20])
def test_rules_stay_accurate_with_few_positive_labels(rows, good_labels):
    positive_labels = [(n, 1) for n in range(200) if n % 5][:good_labels]
    verdicts_df = evaluate_quality_rules(
        rows(DOCS_SCHEMA, *CORPUS),
        rows(LABELS_SCHEMA, *positive_labels, *((n, 0) for n in range(0, 200, 5))),
    )
    assert (
        np.mean(
            [
                kept == (n % 5 > 0)
                for n, kept in collect_sorted_tuples(verdicts_df, "doc_id", "kept")
            ]
        )
        > 0.95
    )


def test_keeps_clean_documents_when_labels_are_empty(rows, caplog):
    retained_ids = collect_sorted_tuples(
        drop_rejected(rows(DOCS_SCHEMA, *CORPUS, (None, "short")), rows(LABELS_SCHEMA)),
        "doc_id",
    )
    assert {(n,) for n in range(300) if n % 5} <= set(retained_ids) and (
        None,
    ) not in retained_ids
    assert "only the fixed rules apply" in caplog.text


def test_rules_handle_single_row_and_empty_input(rows):
    assert collect_sorted_tuples(
        evaluate_quality_rules(rows(DOCS_SCHEMA, (1, prose(1))), rows(LABELS_SCHEMA)),
        "anomaly",
        "kept",
    ) == [(0.0, True)]
    assert evaluate_quality_rules(rows(DOCS_SCHEMA), rows(LABELS_SCHEMA)).isEmpty()


def test_rule_verdicts_on_sample_data(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(RULE_STATISTICS_SQL).to_arrow_table()
    verdicts_df = document_rule_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    labelled_df = verdicts_df.filter(~col("base_failed")).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean(
            [
                kept == label
                for kept, label in collect_sorted_tuples(labelled_df, "kept", "quality")
            ]
        )
        > 0.98
    )


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    num_features = quality.NUM_FEATURES
    weights = {
        "bias": np.array([0.2]),
        "linear": rng.normal(size=num_features),
        "factors": rng.normal(size=(num_features, 3)),
    }
    return (
        QualityModel(weights),
        Ragged.of_sizes(np.array([3, 5, 8, 13, 5, 21, 34]), [4, 3]),
        rng.random(7),
    )


def test_factorization_machine_logits_match_explicit_pairwise_sum(machine):
    model, features, values = machine
    linear = model.weights["linear"]
    factors = model.weights["factors"]
    for logit, feature_ids, feature_values in zip(
        model.logits(features, values), features.lists(), np.split(values, [4])
    ):
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(zip(feature_ids, feature_values), 2)
        )
        assert logit == pytest.approx(
            0.2 + linear[feature_ids] @ feature_values + interactions
        )


def test_factorization_machine_gradients_match_finite_differences(machine):
    model, features, values = machine
    gradients = model.gradients(features, values, np.array([1, 0]))

    def compute_loss() -> float:
        return np.logaddexp(0, model.logits(features, values) * [-1, 1]).mean()

    for name, index in (
        ("bias", 0),
        ("linear", 5),
        ("factors", (5, 1)),
        ("factors", (34, 0)),
    ):
        base_loss = compute_loss()
        model.weights[name][index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradients[name][index], abs=1e-4
        )


def test_classifier_scores_unseen_junk_low_and_handles_edge_case_rows(rows):
    docs = with_conflicting_columns(rows(DOCS_SCHEMA, *CORPUS, *EDGE_CASE_ROWS))
    labels = rows(LABELS_SCHEMA, *KNOWN_LABELS, (9001, 0), (9004, 1))
    scored_rows = collect_sorted_tuples(
        score_quality(
            docs, fit_quality_model(docs, labels, metadata=["n_chars"], max_rows=150)
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(CORPUS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.3 for n in range(200, 300)] == [
        n % 5 > 0 for n in range(200, 300)
    ]
    assert (
        scored_rows.count((9004, scores[9004])) == 2
        and min(scores[None], scores[9005]) > 0.5
    )


def test_classifier_learns_xor_feature_interaction(rows):
    docs = rows(
        DOCS_SCHEMA,
        *((n, "yes" if n % 2 else "no", None, "ab"[n // 2 % 2]) for n in range(80)),
    )
    labels = [(n, n % 2 ^ n // 2 % 2) for n in range(80)]
    model = fit_quality_model(
        docs, rows(LABELS_SCHEMA, *labels[:60]), metadata=["source"]
    )
    assert [
        (n, round(score))
        for n, score in collect_sorted_tuples(score_quality(docs, model))
    ] == labels


def test_classifier_handles_empty_input(rows):
    model = fit_quality_model(rows(DOCS_SCHEMA), rows(LABELS_SCHEMA))
    assert collect_sorted_tuples(
        score_quality(rows(DOCS_SCHEMA, (1, prose(1)), (2, None)), model)
    ) == [(1, 0.5), (2, 0.5)]
    assert score_quality(rows(DOCS_SCHEMA), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = document_quality_scores(spark, sample_dir).join(labels, "doc_id")
    held_out = collect_sorted_tuples(
        scores_df.filter(col("held_out")), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out
                    if actual == label
                ]
            )
            > 0.85
        )

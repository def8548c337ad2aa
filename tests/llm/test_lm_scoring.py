"""Tests for cross-entropy difference scoring against pure-Python reference models. All texts are synthetic."""

from collections import Counter
from itertools import pairwise
from math import log

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from storetally.llm.corpus import join_labels
from storetally.llm.lm_scoring import (
    document_cross_entropies,
    fit_contrast_model,
    score_contrast,
    score_training_documents,
)
from storetally.llm.text_blocks import hash_lowercase_words
from tests.llm.texts import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def build_reference_scorer(corpus: list[list[str]], vocabulary: set[str]):
    """Fit a smoothed bigram model and return a function that computes a text's mean negative log-likelihood."""

    def get_bigrams(words: list[str]) -> list[tuple]:
        return list(
            pairwise(
                [
                    "<edge>",
                    *(word if word in vocabulary else "<other>" for word in words),
                    "<edge>",
                ]
            )
        )

    bigram_counts = Counter(bigram for words in corpus for bigram in get_bigrams(words))
    unigram_counts = Counter()
    n_successors = Counter()
    for (previous, _), count in bigram_counts.items():
        unigram_counts[previous] += count
        n_successors[previous] += 1
    n_tokens = unigram_counts.total()

    def estimate_prob(previous: str, word: str) -> float:
        unigram_prob = 0.95 * unigram_counts[word] / n_tokens + 0.05 / (
            len(vocabulary) + 2
        )
        discounted_count = max(bigram_counts[previous, word] - 1, 0)
        return (
            (discounted_count + n_successors[previous] * unigram_prob)
            / unigram_counts[previous]
            if unigram_counts[previous]
            else unigram_prob
        )

    assert sum(
        estimate_prob("<other>", word) for word in [*vocabulary, "<other>", "<edge>"]
    ) == pytest.approx(1)
    return lambda words: sum(
        -log(estimate_prob(*bigram)) for bigram in get_bigrams(words)
    ) / (len(words) + 1)


@pytest.mark.parametrize(
    "min_share, in_halves",
    [(1e-6, False), (1e-3, True)],
    ids=["common pairs", "joined pairs"],
)
def test_losses_match_reference_models(rows, as_if_large, min_share, in_halves):
    records = [
        (n, prose(n, 150, lang), lang) for n, lang in enumerate(["ka", "or", "да"] * 30)
    ] + EDGE_CASE_ROWS
    records.append((9100, prose("unseen", 150, "ka"), None))
    docs_df = with_conflicting_columns(rows(DOCS_SCHEMA, *records))
    scores = score_contrast(
        docs_df,
        fit_contrast_model(docs_df, col("lang") == "ka", None, min_share, in_halves),
    ).collect()

    general_corpus = [(text or "").lower().split() for _, text, *_ in records]
    target_corpus = [
        tokens for tokens, record in zip(general_corpus, records) if record[2] == "ka"
    ]
    word_counts = Counter(word for tokens in target_corpus for word in tokens)
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def assign_fold(tokens: list[str]) -> int:
        return int(hash_lowercase_words(pa.array([" ".join(tokens)])).values.sum() % 2)

    def get_training_docs(fold: int, corpus: list[list[str]]) -> list[list[str]]:
        return [
            tokens for tokens in corpus if not in_halves or assign_fold(tokens) != fold
        ]

    scorers = [
        [
            build_reference_scorer(get_training_docs(fold, corpus), vocabulary)
            for corpus in (target_corpus, general_corpus)
        ]
        for fold in (0, 1)
    ]

    scores_by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(records) - 1
    for (doc_id, *_), tokens in zip(records, general_corpus):
        target_loss, general_loss = (
            scorer(tokens) for scorer in scorers[assign_fold(tokens)]
        )
        assert scores_by_id[doc_id][1:] == pytest.approx(
            (len(tokens) + 1, target_loss, general_loss, target_loss - general_loss),
            abs=1e-5,
        )
    assert scores_by_id[9100].difference < min(
        scores_by_id[n].difference for n in range(90) if n % 3
    )


def test_scores_are_independent_of_min_share(rows, as_if_large):
    texts = [f"the the the the red fox once{n} the owl{n // 2} red" for n in range(8)]
    records = [(n, text, "ka") for n, text in enumerate(texts)] + [
        (8, "der " * 40 + "red fox owl1", "or")
    ]
    docs_df = rows(DOCS_SCHEMA, *records)
    models = [
        fit_contrast_model(docs_df, col("lang") == "ka", min_share=share)
        for share in (1e-6, 0.1, 1.0)
    ]
    all_broadcast, some_broadcast, none_broadcast = (
        collect_sorted_tuples(score_contrast(docs_df, model)) for model in models
    )
    assert (
        all_broadcast
        == some_broadcast
        == none_broadcast
        == collect_sorted_tuples(score_training_documents(models[1]))
    )


def test_empty_corpus_produces_uniform_models(rows):
    model = fit_contrast_model(rows(DOCS_SCHEMA), lit(True))
    assert score_contrast(rows(DOCS_SCHEMA), model).isEmpty()
    assert collect_sorted_tuples(
        score_contrast(rows(DOCS_SCHEMA, (1, "a b")), model)
    ) == [pytest.approx((1, 3, log(2), log(2), 0))]


def test_joined_labels_are_independent_of_broadcast_limit(rows, as_if_large):
    docs_df = rows(DOCS_SCHEMA, (1, "a"), (2, "b"), (None, "c"))
    labels_df = rows(LABELS_SCHEMA, (1, 1), (1, 1), (2, 0), (None, 1))
    for broadcast_limit in (0, 10):
        labelled_rows = collect_sorted_tuples(
            join_labels(docs_df, labels_df, "quality", broadcast_limit)
        )
        assert labelled_rows == [(None, "c", None), (1, "a", True), (2, "b", False)]


def test_sample_scores_reflect_quality_not_label_presence(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = (
        document_cross_entropies(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        scores.doc_id.nunique()
        == len(scores)
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    unlabelled_median, low_quality_median, high_quality_median = scores.groupby(
        scores.quality.fillna(-1)
    ).difference.median()
    assert (
        abs(unlabelled_median - high_quality_median)
        < (low_quality_median - high_quality_median) / 4
    )

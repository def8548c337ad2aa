"""Tests for language identification in multilingual documents. All languages and texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from storetally.llm.language import (
    _estimate_shares,
    _select_languages,
    document_languages,
    fit_language_model,
    identify_languages,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (doc_id, prose(doc_id, 200, lang), lang)
        for doc_id in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [(1, "1 2 3", "digits"), (2, prose(0, 500, "ka"), None)]
    return fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(
                make_arrow_table(
                    DOCS_SCHEMA, training_rows + invalid_rows + EDGE_CASE_ROWS
                )
            )
        )
    )


def test_identifies_languages_and_shares_in_multilingual_documents(rows, model):
    mixtures = [
        {"ka": 100},
        {"ka": 300, "or": 100},
        {"ka": 100, "or": 150, "да": 300},
        {"да": 3},
    ]
    doc_segments = [
        {lang: prose("new", n_words, lang) for lang, n_words in mixture.items()}
        for mixture in mixtures
    ]
    docs_df = rows(
        DOCS_SCHEMA,
        *(
            (doc_id, " ".join(segments.values()), "wrong")
            for doc_id, segments in enumerate(doc_segments)
        ),
    )
    for (_, primary_lang, score, languages), segments in zip(
        collect_sorted_tuples(identify_languages(docs_df, model)), doc_segments
    ):
        byte_counts = {
            lang: len(segment.encode()) for lang, segment in segments.items()
        }
        shares = {
            lang: n_bytes / sum(byte_counts.values())
            for lang, n_bytes in byte_counts.items()
        }
        assert dict(languages) == pytest.approx(shares, abs=0.03)
        assert primary_lang == max(shares, key=shares.get) and score == pytest.approx(
            shares[primary_lang], abs=0.03
        )


@pytest.mark.parametrize("penalty, sizes", [(3, [2, 2]), (200, [1, 2])])
def test_penalty_controls_detection_of_short_second_language_passage(
    rows, model, penalty, sizes
):
    docs_df = rows(
        DOCS_SCHEMA,
        (1, f"{prose(1, 400)} {prose(2, 12, 'ka')}"),
        (2, f"{LONG_TEXT} {prose(3, 2000, 'да')}"),
    )
    mixtures = collect_sorted_tuples(
        identify_languages(docs_df, model, penalty), "doc_id", "languages"
    )
    assert [len(mixture) for _, mixture in mixtures] == sizes


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(1)
    likelihoods = rng.dirichlet(np.ones(50), 2).T
    counts = rng.multinomial(2000, likelihoods @ [0.3, 0.7]).astype(float)
    best_share = max(
        np.linspace(0, 1, 1001),
        key=lambda share: counts @ np.log(likelihoods @ [share, 1 - share]),
    )
    assert _estimate_shares(likelihoods, counts)[1][0] == pytest.approx(
        best_share, abs=0.003
    )


@pytest.mark.parametrize(
    "shares", [[1], [0.7, 0.3], [0.995, 0.005], [0.5, 0.3, 0.2], [0.4, 0.3, 0.2, 0.1]]
)
def test_language_selection_matches_exhaustive_search(shares):
    rng = np.random.default_rng(2)
    ngram_count = 5_000
    penalty = 6
    likelihoods = 0.99 * rng.dirichlet(np.full(400, 0.1), 6).T + 0.01 / 400
    counts = rng.multinomial(
        ngram_count, likelihoods[:, : len(shares)] @ shares
    ).astype(float)

    def score_subset(subset: tuple[int, ...]) -> float:
        return _estimate_shares(likelihoods[:, subset], counts)[0] - len(
            subset
        ) * penalty * np.log(ngram_count)

    subsets = (
        subset for size in range(1, 7) for subset in combinations(range(6), size)
    )
    assert set(_select_languages(likelihoods, counts, penalty)[0]) == set(
        max(subsets, key=score_subset)
    )


def test_handles_edge_cases(rows, model):
    predictions = collect_sorted_tuples(
        identify_languages(
            with_conflicting_columns(rows(DOCS_SCHEMA, *EDGE_CASE_ROWS)), model
        ),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == ("ka", "or", "да")
    assert predictions == [
        (None, "or", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003)),
        *((doc_id, "or", 1.0) for doc_id in (9004, 9004, 9005)),
        (9006, "und", 0.0),
    ]


def test_ties_are_broken_alphabetically(rows):
    docs_df = rows(DOCS_SCHEMA, (1, prose(1), "b"), (2, prose(1), "a"))
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    with pytest.raises(ValueError):
        fit_language_model(docs_df, max_languages=1)


def test_handles_empty_inputs(rows, model):
    assert identify_languages(rows(DOCS_SCHEMA), model).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(
            rows(DOCS_SCHEMA, (1, "word")), fit_language_model(rows(DOCS_SCHEMA))
        )
    ) == [(1, "und", 0.0, [])]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    held_out_rows = collect_sorted_tuples(
        predictions_df.filter(col("held_out")), "lang", "lang_pred"
    )
    assert (
        len(held_out_rows) > 200
        and np.mean([lang == predicted for lang, predicted in held_out_rows]) > 0.98
    )

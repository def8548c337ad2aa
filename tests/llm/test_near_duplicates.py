"""Test near-duplicate clustering against a brute-force pairwise comparison. All texts are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from storetally.llm import near_duplicates
from storetally.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_clusters,
    probability_jaccard,
    compute_minhash_signatures,
    compute_weighted_shingles,
)
from storetally.llm.text_blocks import Ragged
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def count_shingles(text: str, shingle_size: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in count_pairs.items())
        for (a, b), n in count_pairs.items()
        if a and b
    )


def brute_force_clusters(texts: list[str], shingle_size: int = 5) -> list[int]:
    cluster_ids, shingles = list(range(len(texts))), [
        count_shingles(text, shingle_size) for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and reference_similarity(shingles[i], shingles[j]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_minhash_signatures_approximate_probability_jaccard():
    base_text = prose(1, 60)
    texts = [
        base_text,
        apply_random_edits(base_text, 2, Random(0)),
        base_text + " a b c d e" * 9,
        "a b c d e " * 4 + base_text,
    ]
    texts += ["a b", "A\tb", prose(2)]
    shingles, weights = compute_weighted_shingles(pa.array(texts), 5)
    weighted_shingles = list(
        zip(shingles.lists(), Ragged(weights, shingles.bounds).lists())
    )
    signatures = compute_minhash_signatures(shingles, weights, 4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            count_shingles(texts[i]), count_shingles(texts[j])
        )
        assert probability_jaccard(
            *weighted_shingles[i], *weighted_shingles[j]
        ) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        compute_minhash_signatures(
            *compute_weighted_shingles(pa.array([texts[2]]), 5), 4096
        )
        == signatures[2]
    ).all()


def test_clusters_match_brute_force_and_handle_edge_case_rows(rows):
    rng = Random(1)
    base_text = prose("centre", 150)
    passage = prose("passage", 70)
    chain = [prose("chain", 120)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        *(apply_random_edits(base_text, rng.randrange(1, 5), rng) for _ in range(80)),
        *(f"{passage} {prose(n, rng.randrange(4, 40))}" for n in range(80)),
        *chain,
        *[prose("copied")] * 30,
        *(prose(n) for n in range(100, 120)),
        "two words",
        "TWO\nwords",
        "two other words",
    ]
    rng.shuffle(texts)
    long_duplicate = (9007, f"{LONG_TEXT} more")
    long_distinct = (9008, f"{LONG_TEXT[:400_000]} {prose('end', 60_000)}")
    actual = find_duplicate_clusters(
        with_conflicting_columns(
            rows(
                DOCS_SCHEMA,
                *enumerate(texts),
                *EDGE_CASE_ROWS,
                long_duplicate,
                long_distinct,
            )
        )
    )
    null_id_row, *actual = collect_sorted_tuples(
        actual, "doc_id", "class_id", "class_size", "kept"
    )

    cluster_ids = brute_force_clusters(texts)
    assert 60 < len(set(cluster_ids)) < 160
    assert actual[: len(texts)] == [
        (n, label, cluster_ids.count(label), n == label)
        for n, label in enumerate(cluster_ids)
    ]
    assert [null_id_row, *actual[len(texts) :]] == [
        (None, None, 1, True),
        *((doc_id, 9001, 3, doc_id == 9001) for doc_id in (9001, 9002, 9003)),
        *[(9004, 9004, 2, True)] * 2,
        (9005, 9005, 2, True),
        (9006, 9006, 1, True),
        (9007, 9005, 2, False),
        (9008, 9008, 1, True),
    ]


def test_finds_edges_between_non_leader_documents(
    rows, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 2)
    rng = Random(2)
    texts = [" ".join(rng.sample("abcdefghijklmnopqr", 10)) for _ in range(150)]
    clusters_df = find_duplicate_clusters(
        rows(DOCS_SCHEMA, *enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    cluster_ids = brute_force_clusters(texts, 1)
    assert 100 < len(set(cluster_ids)) < 145 and collect_sorted_tuples(
        clusters_df, "doc_id", "class_id"
    ) == list(enumerate(cluster_ids))


def test_large_buckets_avoid_all_pairs_comparison(rows, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    base_text = prose("centre", 100)
    passage = prose("passage", 60)
    texts = [f"{base_text} copy{n}" for n in range(1000)] + [
        f"{passage} {prose(n, 15)}" for n in range(1000)
    ]
    cluster_ids = collect_sorted_tuples(
        find_duplicate_clusters(rows(DOCS_SCHEMA, *enumerate(texts))), "class_id"
    )
    assert cluster_ids == [(0,)] * 1000 + [(n,) for n in range(1000, 2000)]
    assert sum(pair_counts) <= len(texts) * SimilarityConfig().bands


def test_handles_empty_input(rows):
    assert find_duplicate_clusters(rows(DOCS_SCHEMA)).isEmpty()

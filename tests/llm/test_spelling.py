"""Test spelling variant detection against a brute-force search of all single-character edits."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from storetally.llm.spelling import (
    group_variants,
    find_spelling_variants,
    find_variant_spans,
)
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

WORD_COUNTS_SCHEMA = "word: string, n: bigint"


def tokenize_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            left + letter + right[skip:]
            for left, right in splits
            for letter in ["", *alphabet]
            for skip in (0, 1)
        }
        neighbors[word] = sorted(
            filter(counts.get, edits - {word}),
            key=lambda candidate: (-counts[candidate], candidate),
        )
        if neighbors[word] and counts[neighbors[word][0]] >= 5 * n:
            corrections[word] = neighbors[word][0]

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


@pytest.mark.parametrize("cell_words", [2_048, 20])
def test_dense_vocabulary_with_skewed_prefix_matches_brute_force(
    rows, cell_words, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = Random(1)
    short_words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé🔥", repeat=length)
    ]
    words = [
        *rng.sample(short_words, 800),
        *(f"sharedstem{word}" for word in rng.sample(short_words, 700)),
        "a\0",
        "a\0\0",
    ]
    counts = {word: 5 ** rng.randrange(5) for word in words}
    actual = collect_sorted_tuples(
        group_variants(rows(WORD_COUNTS_SCHEMA, *counts.items()), cell_words=cell_words)
    )
    assert actual == brute_force_corrections(counts)
    assert any(form and form != root for _, form, root, *_ in actual)


def test_handles_ties_chains_duplicates_nulls_and_very_long_words(rows):
    long_word = prose(3, 4_000).replace(" ", "")
    chain = [("x" * (6 + step), 5**step) for step in range(7)]
    records = [
        ("colour", 1),
        ("colour", 1),
        ("color", 10),
        ("colours", 10),
        (None, 9),
        ("", 9),
        ("colon", None),
    ]
    word_counts_df = rows(
        WORD_COUNTS_SCHEMA,
        *chain,
        *records,
        (long_word, 50),
        (long_word[:9_000] + long_word[9_001:], 1),
        (long_word[2:], 1),
    )
    by_word = {
        word: rest
        for word, *rest in collect_sorted_tuples(
            group_variants(with_conflicting_columns(word_counts_df))
        )
    }
    assert by_word["colour"] == ["color", "color", 2, 2, 10] and by_word["color"] == [
        None,
        "color",
        10,
        1,
        None,
    ]
    assert by_word["x" * 6] == ["x" * 7, "x" * 12, 1, 1, 5]
    assert (
        by_word[long_word[:9_000] + long_word[9_001:]]
        == [long_word, long_word, 1, 1, 50]
        and by_word[long_word[2:]][3] == 0
    )
    assert len(by_word) == 13


def test_handles_edge_case_rows(rows):
    records = [*EDGE_CASE_ROWS, (1, "Éclair ÉCLAIRS éclair×2 " * 5, None, None, None)]
    word_counts = Counter(
        word for _, text, *_ in records for word in tokenize_words(text)
    )
    expected = brute_force_corrections(
        {word: n for word, n in word_counts.items() if n >= 5 and len(word) >= 6}
    )
    assert (
        collect_sorted_tuples(
            find_spelling_variants(
                with_conflicting_columns(rows(DOCS_SCHEMA, *records))
            )
        )
        == expected
    )


def test_finds_all_variant_occurrences_with_code_point_offsets(rows, as_if_large):
    # The misspellings are synthetic.
    records = [
        *EDGE_CASE_ROWS,
        *[(1, "🔥 Colour, 가colour×colours; colouré COLOUR")] * 2,
    ]
    roots = {"colour": "color", "ingbre": "ingbres"}
    variant_rows = [
        *((word, root, root) for word, root in roots.items()),
        ("colours", None, "colours"),
    ]
    variants_df = rows("word: string, form: string, root: string", *variant_rows)
    expected = Counter(
        (doc_id, *match.span(), match[0].lower(), roots[match[0].lower()])
        for doc_id, text, *_ in records
        for match in re.finditer("[A-Za-z\xc0-\xff]+", text or "")
        if match[0].lower() in roots
    )
    actual = collect_sorted_tuples(
        find_variant_spans(
            with_conflicting_columns(rows(DOCS_SCHEMA, *records)), variants_df
        )
    )
    assert (
        Counter(actual) == expected
        and expected[1, 2, 8, "colour", "color"] == 2
        and len(actual) > 100
    )


def test_handles_empty_input(rows):
    variants_df = find_spelling_variants(rows(DOCS_SCHEMA))
    assert (
        variants_df.isEmpty()
        and find_variant_spans(rows(DOCS_SCHEMA), variants_df).isEmpty()
    )

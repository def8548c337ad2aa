"""Test that token alignment matches a sequential whole-text reference, however texts are split into ranges."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storetally.llm.token_alignment import (
    FRAGMENT_SCHEMA,
    Vocabulary,
    align_tokens,
    explode_aligned_groups,
    project_token_scores,
    compose,
    document_alignments,
    empty_fragment,
    count_links,
    score_links,
)
from storetally.llm.tokenizer_files import entry_bytes, read_tokenizer_file
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    make_adversarial_rows,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_tuples

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
# SentencePiece (tokenizer B) decodes U+2581 as a space, so these texts do not round-trip.
LOSSY_ROUND_TRIP_DOCS = [(9100, "a ▁ b"), (9101, prose(1) + "▁" + prose(2))]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer_file(A_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=read_tokenizer_file(B_FILE))


@cache
def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer_a, tokenizer_b = tokenizers()

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    if not text:
        return []
    token_ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text)
    token_bytes = [
        entry_bytes(tokenizer_a.id_to_token(token_id)) for token_id in token_ids[0]
    ], list(map(get_piece_bytes, token_ids[1]))
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_index = 0
        for token_id, end in zip(token_ids[side], end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


@pytest.mark.parametrize("range_bytes, fan_in", [(10**6, 8), (1, 16), (23, 2)])
def test_alignment_matches_reference_for_any_range_size_and_fan_in(
    rows, range_bytes, fan_in
):
    records = [
        *make_adversarial_rows(400),
        *LOSSY_ROUND_TRIP_DOCS,
        *EDGE_CASE_ROWS[:6],
        (None, "x" * 200),
        (9004, " " * 70),
    ]
    vocabularies = Vocabulary.read(A_FILE), Vocabulary.read(B_FILE)
    aligned_df = align_tokens(
        with_conflicting_columns(rows(DOCS_SCHEMA, *records)),
        *vocabularies,
        range_bytes,
        fan_in,
    )

    def to_ids_and_sizes(groups: list) -> list[tuple]:
        ids = [
            tuple(token_id for group in groups for token_id in group[side])
            for side in (0, 1)
        ]
        return ids + [tuple(len(group[side]) for group in groups) for side in (0, 1)]

    actual = Counter(
        (doc_id, *map(tuple, arrays)) for doc_id, *arrays in aligned_df.collect()
    )
    assert actual == Counter(
        (doc_id, *to_ids_and_sizes(groups_of(text))) for doc_id, text, *_ in records
    )


def test_group_byte_offsets_match_source_text(rows):
    records = [
        *make_adversarial_rows(200),
        *LOSSY_ROUND_TRIP_DOCS,
        *EDGE_CASE_ROWS[:6],
        (9005, prose("long", 12_000)),
    ]
    vocab_a = Vocabulary.read(A_FILE)
    vocab_b = Vocabulary.read(B_FILE)
    aligned_df = with_conflicting_columns(
        align_tokens(rows(DOCS_SCHEMA, *records), vocab_a, vocab_b)
    )
    groups = explode_aligned_groups(aligned_df, vocab_a).collect()
    texts = {doc_id: text for doc_id, text, *_ in records}

    assert len(groups) == sum(len(groups_of(text)) for _, text, *_ in records)
    for doc_id, group_index, start, end, a_ids, b_ids in groups:
        group_bytes = b"".join(
            entry_bytes(tokenizers()[0].id_to_token(token_id)) for token_id in a_ids
        )
        assert (a_ids, b_ids) == groups_of(texts[doc_id])[group_index]
        assert texts[doc_id].encode()[start:end] == (
            group_bytes if group_index else group_bytes[1:]
        )
    assert explode_aligned_groups(aligned_df.limit(0), vocab_a).isEmpty()


def test_alignment_metrics_on_sample_data_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    records = [
        *zip(sample["doc_id"][:150], sample["text"]),
        *EDGE_CASE_ROWS,
        *LOSSY_ROUND_TRIP_DOCS,
    ]
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, records), tmp_path / "documents.parquet"
    )

    link_counts = Counter(
        (a[-1], b[-1]) for _, text, *_ in records for a, b in groups_of(text)
    )
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }

    def compute_metrics(groups: list) -> tuple:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = sum(
            link_counts[link] == max_count_by_b_id[link[1]] for link in links
        ), sum(map(link_counts.get, links))
        return (
            *token_counts,
            len(groups),
            len(links),
            *scores,
            serialized and sha256(serialized.encode()).hexdigest(),
        )

    actual = Counter(collect_sorted_tuples(document_alignments(spark, str(tmp_path))))
    assert actual == Counter(
        (doc_id, *compute_metrics(groups_of(text))) for doc_id, text, *_ in records
    )


def test_fragments_form_a_monoid(rows):
    fragments = [
        ([1], [], [1], [0], True),
        ([2, 3], [4], [2, 0], [1, 0], True),
        ([5, 6], [7, 8], [1, 1], [1, 1], False),
    ]
    triples_df = rows(
        ", ".join(f"{name}: struct<{FRAGMENT_SCHEMA}>" for name in "xyz"),
        *product(fragments, repeat=3),
    )
    x = col("x")
    y = col("y")
    z = col("z")
    identity = empty_fragment()
    laws = (
        compose(compose(x, y), z) == compose(x, compose(y, z)),
        compose(identity, x) == x,
        compose(x, identity) == x,
    )
    assert set(collect_sorted_tuples(triples_df.select(*laws))) == {(True, True, True)}


def test_links_tied_for_max_count_are_all_marked_best(rows):
    schema = "row: int, n_best: string, links: array<struct<a_id: int, b_id: int, times: int>>"
    links_df = rows(
        schema,
        (1, "x", [(1, 9, 2), (2, 9, 1), (3, 9, 1)]),
        (1, "y", [(2, 9, 1)]),
        (None, "z", None),
    )
    assert collect_sorted_tuples(count_links(links_df)) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    scores = collect_sorted_tuples(
        score_links(links_df), "row", "n_links", "n_best", "count_sum"
    )
    assert scores == [(None, 0, 0, 0), (1, 1, 1, 2), (1, 4, 3, 7)]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="bytes"):
        Vocabulary.read("word_bpe_49k.json")


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(make_arrow_table(DOCS_SCHEMA, []), tmp_path / "documents.parquet")
    assert document_alignments(spark, str(tmp_path)).isEmpty()


def test_score_projection_preserves_group_sums(rows):
    records = [*make_adversarial_rows(200), *LOSSY_ROUND_TRIP_DOCS, *EDGE_CASE_ROWS]
    aligned_df = align_tokens(
        rows(DOCS_SCHEMA, *records), Vocabulary.read(A_FILE), Vocabulary.read(B_FILE)
    )
    a_to_b = project_token_scores(col("a_ids"))
    b_to_a = project_token_scores(col("b_ids"), "b_sizes", "a_sizes")

    def distribute_scores(groups: list, side: int) -> tuple:
        return tuple(
            sum(group[side]) / len(group[1 - side])
            for group in groups
            for _ in group[1 - side]
        )

    actual = Counter(
        (doc_id, *map(tuple, arrays))
        for doc_id, *arrays in aligned_df.select("doc_id", a_to_b, b_to_a).collect()
    )
    assert actual == Counter(
        (doc_id, *(distribute_scores(groups_of(text), side) for side in (0, 1)))
        for doc_id, text, *_ in records
    )


def test_score_projection_handles_nulls_and_length_mismatches(rows):
    score_arrays = [[1.0, None, 3.0], None, [1.0], []]
    schema = "n: int, scores: array<double>, a_sizes: array<int>, b_sizes: array<int>"
    aligned_df = rows(
        schema, *((n, scores, [2, 1], [1, 2]) for n, scores in enumerate(score_arrays))
    )
    projected_df = aligned_df.select("n", project_token_scores(col("scores")))
    assert collect_sorted_tuples(projected_df) == [
        (0, [None, 1.5, 1.5]),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert rows(schema).select(project_token_scores(col("scores"))).collect() == []

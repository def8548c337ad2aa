"""Tests that distinct-word BPE encoding and join-based decoding match the tokenizers library run on full texts."""

import json
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from storetally.llm.bpe import (
    BpeTokenizer,
    decode_documents,
    encode_documents,
    encoded_documents,
    round_trip,
    vocabulary_usage,
    word_table,
)
from storetally.llm.tokenizer_files import read_tokenizer_file
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_adversarial_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenize_with_reference_library(
    name: str, texts: list[str | None]
) -> list[tuple[tuple[int, ...], str]]:
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            tuple(encoding.ids),
            reference_tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for encoding in encodings
    ]


@pytest.mark.parametrize(
    "name, frequent_bytes", [(WORD_ENDS, 0), (WORD_ENDS, 30_000), (BYTE_LEVEL, 30_000)]
)
def test_edge_cases_match_reference_with_small_broadcast_limit(
    rows, as_if_large, name, frequent_bytes
):
    records = [
        *make_adversarial_rows(1_500),
        *EDGE_CASE_ROWS,
        (None, "another text without an id"),
        (9004, "an id used again"),
    ]
    tokenizer = BpeTokenizer.read(name)
    encoded_df = encode_documents(
        with_conflicting_columns(rows(DOCS_SCHEMA, *records)), tokenizer, frequent_bytes
    )
    decoded_rows = decode_documents(
        encoded_df.withColumn("position", encoded_df["ids"]), tokenizer
    ).collect()
    expected = tokenize_with_reference_library(name, [record[1] for record in records])
    assert Counter(
        (row.doc_id, tuple(row.position), row.text) for row in decoded_rows
    ) == Counter((record[0], *result) for record, result in zip(records, expected))
    round_trip_rows = round_trip(
        with_conflicting_columns(rows(DOCS_SCHEMA, *records)), tokenizer, frequent_bytes
    ).collect()
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in round_trip_rows
    ) == Counter((record[0], *result) for record, result in zip(records, expected))


def test_sample_document_digests_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )
        for doc_id, (ids, text) in zip(
            docs["doc_id"], tokenize_with_reference_library(WORD_ENDS, docs["text"])
        )
    ]
    assert collect_sorted_tuples(encoded_documents(spark, sample_dir)) == sorted(
        expected
    )


def test_word_table_has_one_row_per_distinct_word(rows):
    words_df = word_table(
        rows(DOCS_SCHEMA, (1, "a b\na"), (2, "b a")), BpeTokenizer.read(WORD_ENDS)
    )
    assert collect_sorted_tuples(words_df, "word", "n") == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_vocabulary_usage_matches_reference_token_counts(rows, name):
    records = [*make_adversarial_rows(300), *EDGE_CASE_ROWS]
    tokenizer = BpeTokenizer.read(name)
    token_counts = Counter(
        token_id
        for ids, _ in tokenize_with_reference_library(
            name, [record[1] for record in records]
        )
        for token_id in ids
    )
    usage_df = vocabulary_usage(
        with_conflicting_columns(rows(DOCS_SCHEMA, *records)), tokenizer
    )
    assert collect_sorted_tuples(usage_df) == sorted(
        (token_id, piece, token_counts[token_id])
        for token_id, piece in tokenizer.pieces.items()
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(rows):
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(BYTE_LEVEL))
    truncated_ids = reference_tokenizer.encode("a🔥b").ids[:2]
    encoded_df = rows(
        "ids: array<int>",
        (None,),
        ([],),
        ([None, 64, 10**6, -1, 65],),
        (truncated_ids,),
    )
    texts = collect_sorted_tuples(
        decode_documents(encoded_df, BpeTokenizer.read(BYTE_LEVEL))
    )
    assert texts == [
        ("",),
        ("",),
        ("ab",),
        (reference_tokenizer.decode(truncated_ids),),
    ]


def test_rejects_tokenizer_whose_tokens_span_words(tmp_path):
    config = json.loads(read_tokenizer_file(BYTE_LEVEL))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        BpeTokenizer.read(str(tmp_path / "unsplit.json"))


def test_handles_empty_input(rows):
    tokenizer = BpeTokenizer.read(WORD_ENDS)
    assert decode_documents(
        encode_documents(rows(DOCS_SCHEMA), tokenizer), tokenizer
    ).isEmpty()
    assert round_trip(rows(DOCS_SCHEMA), tokenizer).isEmpty()
    assert collect_sorted_tuples(
        vocabulary_usage(rows(DOCS_SCHEMA), tokenizer).groupBy("n").count()
    ) == [(0, len(tokenizer.pieces))]

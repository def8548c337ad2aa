"""Align the output of two tokenizers on the same text by byte offset.

A shared boundary is an offset where both tokenizers end a token. These boundaries split a text into alignment groups.
Each byte range produces a fragment: an open prefix up to its first shared boundary, the complete groups, and an open
suffix after its last shared boundary. Composing adjacent fragments merges the group between them. Composition is
associative, so the ranges of a very long text are tokenized in separate tasks and combined with a tree reduction.
A short text is a single range and is never shuffled.

A fragment holds each tokenizer's ``ids`` and ``sizes``. Sizes are token counts: the first is for the prefix, the last
for the suffix, and the rest for the complete groups. A range with no shared boundary has a single size.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from storetally.columns import WHITE_SPACE
from storetally.llm.corpus import sanitize_text
from storetally.llm.text_blocks import Ragged, iter_blocks, run_start_mask
from storetally.llm.tokenizer_files import (
    encode_each,
    entry_bytes,
    is_plain_byte_level,
    load_tokenizer,
    read_tokenizer_file,
)
from storetally.storage import materialize

RANGE_BYTES, FAN_IN = 2**16, 8
# Per-task limits: bytes of text per block, words per encoding batch, and words in the token cache.
BLOCK_BYTES = 2**21
ENCODED_WORDS = 2**13
REMEMBERED_WORDS = 1_000_000

IDS = ("a_ids", "b_ids")
SIZES = ("a_sizes", "b_sizes")
ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
)
FRAGMENT_SCHEMA = f"{ALIGNMENT_SCHEMA}, faithful boolean"
LINKS_TYPE = "array<struct<a_id int, b_id int, times int>>"
SUMMARY_SCHEMA = (
    f"n_a long, n_b long, n_groups long, groups_sha256 string, links {LINKS_TYPE}"
)
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [char.encode()[0] for char in WHITE_SPACE]
)

Encoder = Callable[[list[str]], list[list[int]]]
# Converts fragment columns into a task's output columns.
Finalizer = Callable[[list[pa.Array]], list[pa.Array]]


def document_alignments(
    spark: SparkSession,
    sf_dir: str,
    a_file: str = "byte_bpe_50k.json",
    b_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document under two tokenizers and return its counts, link frequency scores and groups digest."""
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    summaries_df = summarize_alignments(
        docs_df, Vocabulary.read(a_file), Vocabulary.read(b_file)
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return score_links(summaries_df).select("doc_id", *count_cols, "groups_sha256")


# --- Tokenizers -------------------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a factory that tasks call to build an encoder for space-prefixed words."""

    token_bytes: pa.Array
    load: Callable[[], Encoder]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a byte-level ``.json`` file or a SentencePiece model. Raises ``ValueError`` if tokens can span words."""
        content = read_tokenizer_file(path)
        if path.endswith(".json"):
            if not is_plain_byte_level(json.loads(content)):
                raise ValueError(f"{path} does not keep a text's bytes")
            tokenizer = load_tokenizer(content)
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            return cls(
                pa.array(map(entry_bytes, tokens), pa.binary()),
                partial(_build_byte_level_encoder, content),
            )

        model = SentencePieceProcessor(model_proto=content)
        pieces = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(len(model))
        ]
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        as_bytes = (
            bytes.fromhex(text[3:-1]) if model.is_byte(i) else text.encode()
            for i, text in enumerate(pieces)
        )
        return cls(
            pa.array(as_bytes, pa.binary()),
            partial(_build_sentencepiece_encoder, content),
        )


def _build_byte_level_encoder(definition: bytes) -> Encoder:
    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = True
    return partial(encode_each, tokenizer)


def _build_sentencepiece_encoder(content: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=content)
    # Strip the leading space because SentencePiece adds its own.
    return lambda words: model.encode([word[1:] for word in words], num_threads=1)


# --- Alignment --------------------------------------------------------------------------------------------------------


def align_tokens(
    docs_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    range_bytes: int = RANGE_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's ``doc_id``, token ids (``a_ids``, ``b_ids``) and group sizes (``a_sizes``, ``b_sizes``).

    Both tokenizers encode the full text with a leading space and treat special token strings as plain text.
    Texts that are null, empty or fail to round-trip through either tokenizer produce empty lists. Duplicate rows and
    rows with a null or duplicate id each get their own result. Other columns are not read, and empty input returns no
    rows. ``range_bytes`` and ``fan_in`` tune the tree reduction for long texts and do not affect the result.
    """
    return _run_alignment(
        docs_df, a, b, range_bytes, fan_in, _finalize_fragments, ALIGNMENT_SCHEMA
    )


def summarize_alignments(
    docs_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    range_bytes: int = RANGE_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``n_a``, ``n_b``, ``n_groups``, the digest and :func:`token_links` for each :func:`align_tokens` row.

    Summaries are computed in the task that completes a text's fragment, so a short text's tokens never leave that task.
    """
    return _run_alignment(
        docs_df, a, b, range_bytes, fan_in, _summarize_fragments, SUMMARY_SCHEMA
    )


def explode_aligned_groups(aligned_df: DataFrame, a: Vocabulary) -> DataFrame:
    """Explode :func:`align_tokens` output into one row per group, for projecting masks or scores between tokenizers.

    Each row has the ``doc_id``, a zero-based ``group`` index, the ``start`` and exclusive ``end`` byte offsets in the
    text, and the group's ``a_ids`` and ``b_ids``. The added leading space is not part of the text, so a group with only
    that space has an empty span. Texts without tokens produce no rows, and duplicate rows are preserved. Other columns
    are not read, and no shuffle is needed.
    """
    token_lengths = pc.binary_length(a.token_bytes).to_numpy()
    fields = "group long, start long, end long, a_ids array<int>, b_ids array<int>"
    schema = _extend_schema(aligned_df.select("doc_id"), fields)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, (a_ids, b_ids, a_sizes, b_sizes) in zip(
                batch["doc_id"], _iter_alignments(batch.columns[1:])
            ):
                grouped_ids = Ragged.of_sizes(a_ids, a_sizes), Ragged.of_sizes(
                    b_ids, b_sizes
                )
                offsets = np.append(0, np.cumsum(token_lengths[a_ids]) - 1)[
                    grouped_ids[0].bounds
                ]
                spans = (
                    pa.repeat(doc_id, len(a_sizes)),
                    np.arange(len(a_sizes)),
                    offsets[:-1],
                    offsets[1:],
                )
                yield pa.record_batch(
                    [*spans, *(ids.to_arrow() for ids in grouped_ids)], schema.names
                )

    return aligned_df.select("doc_id", *IDS, *SIZES).mapInArrow(explode_batches, schema)


def project_token_scores(
    scores: Column, from_sizes: str = "a_sizes", to_sizes: str = "b_sizes"
) -> Column:
    """Project additive per-token scores from one tokenizer to the other on :func:`align_tokens` rows.

    Each group's total is split evenly across its target tokens, preserving the log-probability of any span between
    shared boundaries. A null score makes its whole group null. The result is null if the list is null or does not have
    exactly one score per token. A text without tokens has an empty list. Each row is processed whole and independently,
    without a shuffle.
    """

    def project_row(
        row_scores: pa.ListScalar, source_sizes: np.ndarray, target_sizes: np.ndarray
    ) -> np.ndarray | None:
        if not row_scores.is_valid or len(row_scores) != source_sizes.sum():
            return None
        groups = Ragged.of_sizes(
            row_scores.values.to_numpy(zero_copy_only=False), source_sizes
        )
        return np.repeat(
            np.bincount(groups.owners, groups.values) / target_sizes, target_sizes
        )

    def project_batch(
        batch_scores: pa.Array, source_sizes: pa.Array, target_sizes: pa.Array
    ) -> pa.Array:
        projected = map(
            project_row,
            batch_scores,
            _to_ragged(source_sizes).lists(),
            _to_ragged(target_sizes).lists(),
        )
        return pa.array(projected, pa.list_(pa.float64()), from_pandas=True)

    return arrow_udf(project_batch, "array<double>")(
        scores.cast("array<double>"), from_sizes, to_sizes
    )


def _run_alignment(
    docs_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    range_bytes: int,
    fan_in: int,
    finalize: Finalizer,
    fields: str,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a tree has to compose at least two fragments at a time")
    prefixed = (
        when(octet_length("text") > 0, concat(lit(" "), sanitize_text()))
        .otherwise("")
        .alias("text")
    )
    is_long = (octet_length("text") > range_bytes).eqNullSafe(True)

    short_df = docs_df.where(~is_long).select("doc_id", prefixed)
    short_result_df = _compute_fragments(
        short_df.withColumns({"after": lit(0), "until": octet_length("text")}),
        a,
        b,
        finalize,
        fields,
    )

    long_df = docs_df.where(is_long).select(
        "doc_id", monotonically_increasing_id().alias("row"), prefixed
    )
    ranges_df = materialize(_split_byte_ranges(long_df, range_bytes))
    fragments_df = _compute_fragments(
        ranges_df.repartition("row", "place"), a, b, list, FRAGMENT_SCHEMA
    )
    max_index = ranges_df.agg(F.max("place")).first()[0]
    while max_index:
        fragments_df = _compose_neighbours(fragments_df, fan_in)
        max_index = max_index // fan_in

    schema = short_result_df.schema

    def finalize_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, *fragment = batch[i : i + 1].columns
                yield pa.record_batch([doc_id, *finalize(fragment)], schema.names)

    return short_result_df.union(
        fragments_df.drop("row", "place").mapInArrow(finalize_roots, schema)
    )


def _finalize_fragments(fragments: list[pa.Array]) -> list[pa.Array]:
    """Convert full-text fragments to alignments, with empty lists for texts that failed to round-trip.

    A full text starts and ends on a shared boundary, so its prefix is its first group and its empty suffix is dropped.
    """
    *lists, is_lossless = fragments
    finalized = []
    for name, ragged in zip(IDS + SIZES, map(_to_ragged, lists)):
        mask = np.repeat(np.asarray(is_lossless), ragged.sizes)
        if name in SIZES:
            mask[ragged.bounds[1:] - 1] = False
        finalized.append(
            Ragged.of_sizes(
                ragged.values[mask],
                (ragged.sizes - (name in SIZES)) * np.asarray(is_lossless),
            )
        )
    return [ragged.to_arrow() for ragged in finalized]


def _summarize_fragments(fragments: list[pa.Array]) -> list[pa.Array]:
    aligned = _finalize_fragments(fragments)
    lengths = (column.value_lengths().cast(pa.int64()) for column in aligned[:3])
    return [*lengths, _compute_digests(*aligned), _links(*aligned)]


def _to_ragged(lists: pa.Array) -> Ragged:
    return Ragged.of_sizes(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())


def compose(left: Column, right: Column) -> Column:
    """Combine the fragments of two adjacent byte ranges, merging the left suffix with the right prefix."""

    def merge_sizes(name: str) -> Column:
        merged = array(element_at(left[name], -1) + right[name][0])
        return concat(
            _drop_last(left[name]), merged, F.slice(right[name], 2, size(right[name]))
        ).alias(name)

    ids = (concat(left[name], right[name]).alias(name) for name in IDS)
    return struct(
        *ids,
        *map(merge_sizes, SIZES),
        (left["faithful"] & right["faithful"]).alias("faithful"),
    )


def empty_fragment() -> Column:
    """Return the fragment of an empty byte range, the identity element of :func:`compose`."""
    return struct(array(), array(), array(lit(0)), array(lit(0)), lit(True)).cast(
        f"struct<{FRAGMENT_SCHEMA}>"
    )


def _drop_last(items: Column) -> Column:
    return F.slice(items, 1, size(items) - 1)


def _compose_neighbours(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Run one level of the tree reduction, composing at most ``fan_in`` adjacent fragments of a text at a time."""
    parent = call_function("div", "place", lit(fan_in)).alias("parent")
    children = collect_list(
        struct("place", struct(*IDS, *SIZES, "faithful").alias("fragment"))
    )
    composed = aggregate(sort_array(children)["fragment"], empty_fragment(), compose)
    parents_df = fragments.groupBy("doc_id", "row", parent).agg(
        composed.alias("fragment")
    )
    return parents_df.select(
        "doc_id", "row", col("parent").alias("place"), inline(array("fragment"))
    )


def _split_byte_ranges(texts_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split texts into byte ranges indexed by ``place``.

    A range's ``text`` contains every word it overlaps in full, and ``after`` and ``until`` are its offsets in that
    text. Only the first split point within a word is kept, so no word is copied more than twice.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch["text"][i].as_buffer()
                word_bounds = _find_word_boundaries(
                    np.frombuffer(text, np.uint8), np.array([0, len(text)])
                )
                splits = np.arange(0, len(text), range_bytes)
                splits = np.append(
                    splits[
                        run_start_mask(np.searchsorted(word_bounds, splits, "right"))
                    ],
                    len(text),
                )
                starts = word_bounds[
                    np.searchsorted(word_bounds, splits[:-1], "right") - 1
                ]
                ends = word_bounds[np.searchsorted(word_bounds, splits[1:])]
                yield pa.record_batch(
                    {
                        **{
                            name: pa.repeat(batch[name][i], len(starts))
                            for name in ("doc_id", "row")
                        },
                        "text": pa.array(
                            (
                                bytes(text[start:end])
                                for start, end in zip(starts, ends)
                            ),
                            pa.string(),
                        ),
                        "place": np.arange(len(starts)),
                        "after": splits[:-1] - starts,
                        "until": splits[1:] - starts,
                    }
                )

    return texts_df.mapInArrow(
        split_batches, _extend_schema(texts_df, "place long, after long, until long")
    )


def _compute_fragments(
    ranges_df: DataFrame, a: Vocabulary, b: Vocabulary, finalize: Finalizer, fields: str
) -> DataFrame:
    """Build a fragment from the tokens ending in each byte range and convert it to ``fields`` with ``finalize``."""
    keys_df = ranges_df.drop("text", "after", "until")
    schema = _extend_schema(keys_df, fields)
    key_names = keys_df.columns

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in batches:
            cache = cache or TokenCache(a, b)
            columns = batch.select(["text", "after", "until", *key_names]).columns
            for texts, starts, ends, *keys in iter_blocks(
                *columns, block_bytes=BLOCK_BYTES
            ):
                fragments = _compute_block_fragments(
                    cache, texts, starts.to_numpy(), ends.to_numpy()
                )
                yield pa.record_batch([*keys, *finalize(fragments)], schema.names)

    return ranges_df.mapInArrow(tokenize_batches, schema)


def _extend_schema(df: DataFrame, fields: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields)]).toNullable()


# --- Per-task tokenization and grouping of a block of ranges ----------------------------------------------------------


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets no token can span: text boundaries and single spaces that precede a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[1:-1] == ord(" "))
        & (data[:-2] != ord(" "))
        & ~IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class TokenCache:
    """Per-task cache of both tokenizers' ids for each word, to avoid re-encoding repeated words."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = [
            (vocabulary.load(), vocabulary.token_bytes) for vocabulary in (a, b)
        ]
        self.token_lengths = [
            pc.binary_length(vocabulary.token_bytes).to_numpy() for vocabulary in (a, b)
        ]
        self.known = self._encode(pa.array([], pa.string()))

    def tokens(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's ``a_ids`` and ``b_ids``. Both are null if either tokenizer fails to round-trip it."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = self.known[:0]
        dict_array = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_array.dictionary, self.known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        chunks = np.split(misses, range(ENCODED_WORDS, len(misses), ENCODED_WORDS))
        self.known = pa.concat_batches(
            [
                self.known,
                *(self._encode(dict_array.dictionary.take(chunk)) for chunk in chunks),
            ]
        )
        return self.known.select(IDS).take(cache_indices[dict_array.indices.to_numpy()])

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_pylist()
        id_columns = []
        is_lossless = np.ones(len(words), bool)
        for encode, token_bytes in self.sides:
            ids = pa.array(encode(word_list) if word_list else [], pa.list_(pa.int32()))
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
            )
            is_lossless &= np.asarray(pc.equal(decoded, words.cast(pa.binary())))
            id_columns.append(ids)
        masked_indices = pa.array(np.arange(len(words)), mask=~is_lossless)
        return pa.record_batch(
            [words, *(ids.take(masked_indices) for ids in id_columns)], ["word", *IDS]
        )


def _compute_block_fragments(
    cache: TokenCache, texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Array]:
    """Return the ``FRAGMENT_SCHEMA`` columns for the tokens that end within each text's ``(start, end]`` byte range."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    _, offsets, data = texts.buffers()
    text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    word_bounds = _find_word_boundaries(
        np.frombuffer(data, np.uint8, text_bounds[-1]), text_bounds
    ).astype(np.int32)
    tokens = cache.tokens(
        pa.StringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), data
        )
    )
    first_words = np.searchsorted(word_bounds, text_bounds)
    is_lossless = (
        np.diff(np.searchsorted(np.flatnonzero(tokens["a_ids"].is_null()), first_words))
        == 0
    )

    ids, token_ends = [], []
    for id_lists, lengths in zip(tokens.columns, cache.token_lengths):
        token_ids = id_lists.values.to_numpy()
        token_offsets = np.concatenate([[0], np.cumsum(lengths[token_ids])])
        text_starts = token_offsets[id_lists.offsets.to_numpy()[first_words[:-1]]]
        first, stop = (
            np.searchsorted(
                token_offsets[1:], text_starts + bound * is_lossless, "right"
            )
            for bound in (starts, ends)
        )
        run_lengths = np.diff(
            np.column_stack([first, stop]).ravel(), prepend=0, append=len(token_ids)
        )
        in_range = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        ids.append(Ragged.of_sizes(token_ids[in_range], stop - first))
        token_ends.append(token_offsets[1:][in_range])

    sizes = []
    for own_ids, own_ends, other_ends in zip(ids, token_ends, reversed(token_ends)):
        is_other_end = np.zeros(text_bounds[-1] + 1, bool)
        is_other_end[other_ends] = True
        boundary_indices = np.flatnonzero(is_other_end[own_ends])
        boundaries_before = np.searchsorted(boundary_indices, own_ids.bounds)
        group_ends = np.insert(
            boundary_indices + 1, boundaries_before[1:], own_ids.bounds[1:]
        )
        sizes.append(
            Ragged.of_sizes(
                np.diff(group_ends, prepend=0).astype(np.int32),
                np.diff(boundaries_before) + 1,
            )
        )
    return [*(ragged.to_arrow() for ragged in ids + sizes), pa.array(is_lossless)]


# --- Links: token pairs that end at the same offset, one per group ----------------------------------------------------


def _iter_alignments(columns: tuple[pa.Array, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over the token ids and group sizes of each aligned text."""
    return zip(*(_to_ragged(column).lists() for column in columns))


def token_links() -> Column:
    """Return an aligned text's distinct links as ``a_id``, ``b_id`` and an occurrence count, ``times``."""
    return arrow_udf(_links, LINKS_TYPE)(*IDS, *SIZES)


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned text's groups serialized as ``a1,a2|b1;a3|b2,b3``, or ``''`` if it has none."""
    return arrow_udf(_compute_digests, "string")(*IDS, *SIZES)


def _links(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> pa.Array:
    pairs = [np.empty(0, np.int64)]
    pair_counts = [np.empty(0, np.int64)]
    offsets = [0]
    for a, b, a_group_sizes, b_group_sizes in _iter_alignments(
        (a_ids, b_ids, a_sizes, b_sizes)
    ):
        packed_pairs = (
            a[np.cumsum(a_group_sizes) - 1].astype(np.int64) << 32
            | b[np.cumsum(b_group_sizes) - 1]
        )
        unique_pairs, counts = np.unique(packed_pairs, return_counts=True)
        pairs.append(unique_pairs)
        pair_counts.append(counts)
        offsets.append(offsets[-1] + len(unique_pairs))
    fields = [
        part.astype(np.int32)
        for part in (
            *np.divmod(np.concatenate(pairs), 2**32),
            np.concatenate(pair_counts),
        )
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["a_id", "b_id", "times"])
    )


def _compute_digests(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> pa.Array:
    num_ids = max(pc.max(ids.flatten()).as_py() or 0 for ids in (a_ids, b_ids)) + 1
    id_strings = pa.array(np.arange(num_ids)).cast(pa.string())
    delimited_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, "", delimiter) for delimiter in ",|;"]
    )

    def hash_groups(
        a: np.ndarray,
        b: np.ndarray,
        a_group_sizes: np.ndarray,
        b_group_sizes: np.ndarray,
    ) -> str:
        run_lengths = np.column_stack([a_group_sizes, b_group_sizes]).ravel()
        side = np.arange(len(run_lengths)) % 2
        is_b = np.repeat(side == 1, run_lengths)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a, b
        codes[np.cumsum(run_lengths) - 1] += (side + 1) * num_ids
        _, offsets, serialized = delimited_ids.take(codes).buffers()
        return sha256(
            serialized[: np.frombuffer(offsets, np.int32)[len(codes)] - 1]
        ).hexdigest()

    alignments = _iter_alignments((a_ids, b_ids, a_sizes, b_sizes))
    return pa.array(
        (
            hash_groups(*alignment) if len(alignment[0]) else ""
            for alignment in alignments
        ),
        pa.string(),
    )


def count_links(links_df: DataFrame) -> DataFrame:
    """Aggregate ``links`` into a ``count`` per (``a_id``, ``b_id``) pair, mapping one vocabulary to the other.

    ``is_best`` flags the most frequent pair for each ``b_id``, including ties. One token in a link is always a suffix
    of the other, so the row count is roughly bounded by the vocabularies' total bytes, regardless of corpus size.
    """
    counts_df = (
        links_df.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("times").alias("count"))
    )
    return counts_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(links_df: DataFrame) -> DataFrame:
    """Replace ``links`` with ``n_links``, ``n_best`` and ``count_sum``, based on :func:`count_links` over all rows.

    Rows without links get zeros. Other columns pass through unless their names collide with these.
    """
    passthrough = struct(
        lit(True).alias("links"),
        *(f"`{name}`" for name in links_df.drop("links").columns),
    )
    keyed_df = materialize(
        links_df.select(
            monotonically_increasing_id().alias("row"),
            passthrough.alias("others"),
            "links",
        )
    )
    counts_df = broadcast(materialize(count_links(keyed_df)))

    times = col("times")
    metrics = {
        "n_links": times,
        "n_best": when(col("is_best"), times),
        "count_sum": times * col("count"),
    }
    joined_df = keyed_df.select("row", inline("links")).join(
        counts_df, ["a_id", "b_id"]
    )
    scores_df = joined_df.groupBy("row").agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )

    scored = col("others")
    for name in metrics:
        scored = scored.withField(name, coalesce(name, lit(0)))
    return (
        keyed_df.join(scores_df, "row", "left")
        .select(scored.alias("scored"))
        .select("scored.*")
        .drop("links")
    )

"""Group spelling variants with a bit-sliced position index.

Two words are neighbours if their edit distance is one: a single insertion, deletion or substitution. The index holds a
bitset of words for each position and letter. A query word is matched letter by letter, and each step updates the
exact-match and one-error bitsets for 64 words at a time, following Wu and Manber (CACM 1992).

The full vocabulary is never collected or broadcast. Neighbours are identical outside any window around their first
difference, so each word is assigned to a few cells (candidate buckets), one per window, with the letters outside the
window as the blocking key. Oversized cells are split the same way until they are small enough. Each neighbour pair is
counted in exactly one cell, and pairs are never materialized: a cell's words are sorted by frequency, so a word's best
neighbour is the lowest set bit of its match bitset.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    sqrt,
    translate,
    unhex,
    when,
)

from storetally.llm.corpus import apply_text_udf, sanitize_text
from storetally.llm.text_blocks import run_start_mask, rebatch_by_group
from storetally.scaling import join_lookup, add_row_numbers
from storetally.storage import materialize

# Word characters: the ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 6, 5, 5

CELL_WORDS = 2_048
# Approximate total number of letters per index. A cell is never split across indexes.
INDEX_LETTERS = 2**16
LANE_BITS = 64
FULL_LANE_MASK = ~np.uint64(0)


def find_spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Apply :func:`group_variants` to the words in ``docs`` that meet the length and count thresholds."""
    return group_variants(
        count_words(extract_words(docs, min_length), min_length, min_count)
    )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, lowercasing A to Z.

    Null and empty texts produce no rows, long texts are not truncated, and input rows are not deduplicated.
    """
    tokens = regexp_extract_all(
        sanitize_text(), lit(_build_word_pattern(min_length)), 0
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", _normalize_word(col("run"))
    )


def find_variant_spans(
    docs: DataFrame, variants: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return the span of every occurrence of a word that :func:`group_variants` assigned a ``form``.

    Each row has the ``doc_id``, the ``start`` and exclusive ``end`` in code points, the ``word`` and its ``root``. The
    variants may come from another corpus. Null and empty texts produce no spans, long texts are not truncated, input
    rows are not deduplicated, other columns are ignored, and empty input returns no rows.
    """
    pattern = _build_word_pattern(min_length)

    def find_starts(texts: pa.Array) -> dict[str, list]:
        return {
            "start": [
                [match.start() for match in re.finditer(pattern, text)]
                for text in texts.to_pylist()
            ]
        }

    tokens = regexp_extract_all(sanitize_text(), lit(pattern), 0).alias("run")
    starts = apply_text_udf(find_starts, "start array<int>", "text")["start"].alias(
        "start"
    )
    occurrences = docs.select("doc_id", tokens, starts).select(
        "doc_id", inline(arrays_zip("run", "start"))
    )
    words = occurrences.select("doc_id", "start", _normalize_word(col("run")))

    root_lookup = materialize(variants.filter(isnotnull("form")).select("word", "root"))
    # The hot join keys are not among the variants, so skew must be estimated from a sample of the occurrences.
    matched = join_lookup(words, root_lookup, ["word"], "doc_id")
    return matched.select(
        "doc_id", "start", (col("start") + length("word")).alias("end"), "word", "root"
    )


def _build_word_pattern(min_length: int) -> str:
    return f"{LETTER_PATTERN}{{{min_length},}}+"


def _normalize_word(token: Column) -> Column:
    return (
        when(token.rlike("[A-Z]"), translate(token, ascii_uppercase, ascii_lowercase))
        .otherwise(token)
        .alias("word")
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its count ``n``."""
    counts = words.groupBy("word").agg(count("*").alias("n"))
    # A single predicate stays after the aggregation. A separate length filter would be pushed down to every occurrence.
    return counts.filter(when(col("n") >= min_count, length("word")) >= min_length)


def group_variants(
    words: DataFrame, min_ratio: float = FORM_RATIO, cell_words: int = CELL_WORDS
) -> DataFrame:
    """Group the spelling variants in a table of ``word`` and count ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's ``form`` is its most frequent
    neighbour if that is at least ``min_ratio`` times as frequent, and null otherwise. Ties go to the first in code
    point order. The ``root`` is the last word in the chain of forms and identifies the group.

    Counts of duplicate words are summed, null or empty words and null counts are dropped, words may have any length,
    other columns are ignored, and empty input returns no rows. ``cell_words`` bounds the work per task and does not
    affect the result.
    """
    valid_words = words.filter((col("word") != "") & isnotnull("n"))
    counts = materialize(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
    ranked = materialize(add_row_numbers(counts, [desc("n"), asc("word")]))

    form_lookup = ranked.select(
        col("rank").alias("best"), col("word").alias("form"), col("n").alias("form_n")
    )
    neighbours = join_lookup(
        _find_similar_words(ranked, cell_words), form_lookup, ["best"], "rank"
    )
    is_variant = (col("best") < col("rank")) & (col("form_n") >= min_ratio * col("n"))
    forms = materialize(
        ranked.join(neighbours, "rank", "left").select(
            "word",
            when(is_variant, col("form")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("form_n")).alias("form_n"),
        )
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the root of every word that has a form, using pointer jumping.

    Each iteration doubles the number of hops. Counts increase with every hop, so there are no cycles.
    """
    edges = forms.filter(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        next_hops = materialize(
            join_lookup(edges, edges.toDF("root", "further"), ["root"], "word", "left")
        )
        if next_hops.filter(isnotnull("further")).isEmpty():
            return edges
        edges = next_hops.select("word", coalesce("further", "root").alias("root"))


# --- Partitioning words into cells ------------------------------------------------------------------------------------
# An entry is a word's rank and its ``middle``: the ``width`` or ``width + 1`` letters not fixed by the cell's key.
# ``takes_end`` is set only where the window reaches the word's end. That cell counts pairs differing by a last letter.


def _find_similar_words(ranked: DataFrame, cell_words: int) -> DataFrame:
    """Return the neighbour count ``n_near`` and the ``best`` neighbour rank for each ``rank`` that has neighbours."""
    width = explode(array(length("word"), length("word") - 1)).alias("width")
    to_split = ranked.select("rank", col("word").alias("middle"), width)
    to_split = to_split.withColumns(
        {"cell": col("width").cast("string").cast("binary"), "takes_end": lit(True)}
    )

    final_entries = []
    while True:
        entries = materialize(_split_cells(to_split))
        # Cells with a one-letter window are already bounded by the alphabet size.
        cell_sizes = entries.filter(col("width") > 1).groupBy("cell").count()
        oversized_cells = materialize(cell_sizes.filter(col("count") > cell_words))
        if oversized_cells.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(
            join_lookup(
                entries, oversized_cells.select("cell"), ["cell"], "rank", "left_anti"
            )
        )
        to_split = join_lookup(
            entries, oversized_cells.select("cell"), ["cell"], "rank", "left_semi"
        )

    cells = (
        reduce(DataFrame.unionByName, final_entries)
        .repartition("cell")
        .sortWithinPartitions("width", "cell", "rank")
    )
    matches = cells.mapInArrow(_search_cells, "rank long, n_near long, best long")
    return materialize(
        matches.groupBy("rank").agg(
            F.sum("n_near").alias("n_near"), F.min("best").alias("best")
        )
    )


def _split_cells(entries: DataFrame) -> DataFrame:
    """Split each entry's window in two (more for very long words) and assign the entry to one cell per sub-window."""
    width = col("width")
    middle = col("middle")
    window = col("window")
    num_windows = greatest(lit(2), ceil(sqrt(width) / 3))
    start, stop = (
        call_function("div", index * width, num_windows).cast("int")
        for index in (window, window + 1)
    )
    end = stop + length(middle) - width
    blocking_key = concat_ws(
        ":",
        window,
        middle.substr(lit(1), start),
        middle.substr(end + 1, length(middle)),
    )
    return entries.withColumn(
        "window", explode(sequence(lit(0), num_windows - 1))
    ).select(
        "rank",
        unhex(md5(concat("cell", lit(b":"), blocking_key.cast("binary")))).alias(
            "cell"
        ),
        middle.substr(start + 1, end - start).alias("middle"),
        (stop - start).alias("width"),
        (col("takes_end") & (window == num_windows - 1)).alias("takes_end"),
    )


# --- Searching the cells of one task ----------------------------------------------------------------------------------


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _find_cell_boundaries):
        cell_starts = np.concatenate([[0], _find_cell_boundaries(batch)])
        widths = batch["width"].to_numpy()
        letter_offsets = (np.cumsum(widths + 1, dtype=np.int64) - widths - 1)[
            cell_starts
        ]
        is_index_start = run_start_mask(widths[cell_starts]) | run_start_mask(
            letter_offsets // INDEX_LETTERS
        )
        for start, end in pairwise([*cell_starts[is_index_start], len(batch)]):
            yield _search_index(batch[start:end])


def _find_cell_boundaries(entries: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(pc.not_equal(entries["cell"][1:], entries["cell"][:-1])) + 1


def _build_bitsets(
    indices: tuple[np.ndarray, ...], shape: tuple[int, ...]
) -> np.ndarray:
    """Build an array of word bitsets in 64-bit lanes. Bit ``w`` is set in the bitsets at row ``w`` of ``indices``."""
    word_ids = np.arange(len(indices[-1]), dtype=np.uint64)[:, None]
    bitsets = np.zeros((*shape, len(word_ids) // LANE_BITS + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (*indices, word_ids // LANE_BITS), np.uint64(1) << word_ids % LANE_BITS
    )
    return bitsets


def _build_cell_lanes(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word IDs, lane IDs and cell bitmasks, with one element for each word and each lane its cell overlaps."""
    cell_starts, cell_ends = (
        np.repeat(edge, np.diff(bounds)) for edge in (bounds[:-1], bounds[1:])
    )
    lane_counts = (cell_ends - 1) // LANE_BITS - cell_starts // LANE_BITS + 1
    word_ids = np.repeat(np.arange(len(cell_starts)), lane_counts)
    lane_ids = (
        np.arange(len(word_ids))
        + (cell_starts // LANE_BITS - np.cumsum(lane_counts) + lane_counts)[word_ids]
    )
    bits_below = np.maximum(cell_starts[word_ids] - lane_ids * LANE_BITS, 0).astype(
        np.uint64
    )
    bits_above = np.maximum((lane_ids + 1) * LANE_BITS - cell_ends[word_ids], 0).astype(
        np.uint64
    )
    return (
        word_ids,
        lane_ids,
        (FULL_LANE_MASK << bits_below) & (FULL_LANE_MASK >> bits_above),
    )


def _search_index(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Index complete cells of the same width, and match each word against the lanes of its own cell."""
    width = entries["width"][0].as_py()
    code_points = (
        np.array(entries["middle"].to_pylist(), f"U{width + 1}")
        .view(np.uint32)
        .reshape(-1, width + 1)
    )
    alphabet, letters = np.unique(code_points, return_inverse=True)
    extra_lengths = pc.utf8_length(entries["middle"]).to_numpy() - width
    letter_index = _build_bitsets(
        (np.arange(width + 1), letters), (width + 1, len(alphabet))
    )
    length_index = _build_bitsets((extra_lengths[:, None],), (2,))

    word_ids, lane_ids, exact = _build_cell_lanes(
        np.concatenate([[0], _find_cell_boundaries(entries), [len(entries)]])
    )
    substitutions = np.zeros_like(exact)
    indels = np.zeros_like(exact)
    query_extra = extra_lengths[word_ids]
    for position in range(width):
        aligned_match = letter_index[position, letters[word_ids, position], lane_ids]
        # After an insertion, the longer word's letters are shifted by one position.
        shifted_match = letter_index[
            position + 1 - query_extra,
            letters[word_ids, position + query_extra],
            lane_ids,
        ]
        first_error = exact & ~aligned_match
        substitutions = (substitutions & aligned_match) | first_error
        indels = (indels | first_error) & shifted_match
        exact &= aligned_match

    indels |= exact * np.asarray(entries["takes_end"])[word_ids]
    # Two words that both have the extra letter are compared in the cells where they are the shorter words.
    matches = (indels & length_index[1 - query_extra, lane_ids]) | (
        substitutions & length_index[0, lane_ids]
    ) * (query_extra == 0)

    word_ids, lane_ids, matches = (
        values[matches != 0] for values in (word_ids, lane_ids, matches)
    )
    group_starts = np.flatnonzero(run_start_mask(word_ids))
    best_ids = lane_ids[group_starts] * LANE_BITS + np.bitwise_count(
        ~matches[group_starts] & (matches[group_starts] - 1)
    )
    ranks = entries["rank"].to_numpy()
    n_near = np.add.reduceat(np.bitwise_count(matches), group_starts, dtype=np.int64)
    return pa.record_batch(
        [ranks[word_ids[group_starts]], n_near, ranks[best_ids]],
        ["rank", "n_near", "best"],
    )

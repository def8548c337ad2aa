"""Detect benchmark contamination in training documents using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) fingerprints a window of words by the minimum hash of its
k-grams. Equal windows have equal fingerprints and adjacent windows usually share one, so looking up about two in
seven positions finds every shared window. Each hit is then extended to full windows and verified by exact match.
"""

import string
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from storetally.llm.corpus import MAX_BROADCAST_KEYS, text_key, sanitize_text, without
from storetally.scaling import join_lookup
from storetally.storage import materialize

SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
DOCUMENT = ["doc_id", "text_key"]


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, with a count and digest of the matched items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    replacements = string.ascii_lowercase + " " * len(SEPARATORS)
    return array_remove(
        split(
            translate(
                sanitize_text(text), string.ascii_uppercase + SEPARATORS, replacements
            ),
            " ",
        ),
        "",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_up_to: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Shorter items form a single window, and items with no words are ignored. ``gram`` and ``broadcast_up_to`` affect
    only performance: a shuffle join is used if the benchmark has more than ``broadcast_up_to`` fingerprints.
    Each output row has ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words covered by a match), the maximal matched
    ``spans`` (zero-based word positions, end exclusive), ``item_ids`` as sorted strings, and ``contaminated``.

    Null texts have no words, and long texts are not truncated. Duplicate rows and rows with a null id each get a
    result. Duplicate items count once; an item with a null id matches words but is omitted from ``item_ids``.
    An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    windows = materialize(_build_benchmark_windows(benchmark, window))
    schemes = _build_winnowing_schemes(
        {length for (length,) in windows.select("length").distinct().collect()},
        window,
        gram,
    )

    fingerprints = materialize(
        reduce(
            DataFrame.unionByName, (scheme.of_benchmark(windows) for scheme in schemes)
        )
    )
    find_seeds = (
        _find_seeds_by_broadcast
        if fingerprints.count() <= broadcast_up_to
        else _find_seeds_by_shuffle
    )
    seeds = materialize(find_seeds(docs, fingerprints, schemes))
    candidates = reduce(
        DataFrame.unionByName, (scheme.extend(seeds) for scheme in schemes)
    )
    matches = join_lookup(candidates, windows, ["passage"], "place")
    documents = seeds.filter(col("start") == 0).select(*DOCUMENT, "n_words")
    return _aggregate_by_document(documents, matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return without(
        docs,
        find_contamination(docs, benchmark, window, gram).filter(col("contaminated")),
    )


@dataclass(frozen=True)
class _WinnowingScheme:
    """Fingerprints windows by their leading k-grams. Expressions expect a ``words`` array and a ``start`` index."""

    lengths: tuple[int, ...]
    gram: int
    grams_per_window: int

    def column(self, role: str) -> str:
        return f"{role}_{self.lengths[0]}"

    def with_hashes(self, rows: DataFrame) -> DataFrame:
        """Precompute the k-gram hashes when multiple windows share them."""
        if self.grams_per_window == 1:
            return rows
        return rows.withColumn(
            self.column("hashes"),
            transform("words", lambda _, index: self._hash_words(index)),
        )

    def fingerprint(self) -> Column:
        """Return the minimum k-gram hash of the window at ``start``."""
        if self.grams_per_window == 1:
            return self._hash_words(col("start"))
        return least(*map(self._hash, range(self.grams_per_window)))

    def of_benchmark(self, windows: DataFrame) -> DataFrame:
        """Return the distinct fingerprints of windows with this scheme's lengths, tagged with its ``shortest`` length."""
        passages = windows.filter(col("length").isin(*self.lengths))
        passages = self.with_hashes(
            passages.select(split("passage", " ").alias("words"), lit(0).alias("start"))
        )
        return (
            passages.select(lit(self.lengths[0]), self.fingerprint())
            .toDF("shortest", "fingerprint")
            .distinct()
        )

    def selects(self) -> Column:
        """Check whether the window's minimum-hash k-gram (rightmost on ties) differs from the previous window's."""
        if self.grams_per_window == 1:
            return lit(True)
        incoming_hash = self._hash(self.grams_per_window - 1)
        outgoing_hash = self._hash(-1)
        return (
            (col("start") == 0)
            | (incoming_hash == self.fingerprint())
            | (outgoing_hash < self.fingerprint())
        )

    def extend(self, seeds: DataFrame) -> DataFrame:
        """Expand each hit into candidate passages, one per window in which its k-gram could have the minimum hash."""
        offsets = explode(sequence(lit(0), lit(self.grams_per_window - 1)))
        shifted_hits = seeds.filter(self.column("hit")).withColumn("step", offsets)
        candidates = shifted_hits.withColumn("words", explode(lit(list(self.lengths))))
        return candidates.filter(
            col("step") + col("words") <= F.size("context")
        ).select(
            *DOCUMENT,
            (col("start") + col("step")).alias("start"),
            xxhash64(*DOCUMENT, "start").alias("place"),
            array_join(F.slice("context", col("step") + 1, col("words")), " ").alias(
                "passage"
            ),
        )

    def _hash_words(self, start: Column) -> Column:
        return xxhash64(*(get("words", start + offset) for offset in range(self.gram)))

    def _hash(self, offset: int) -> Column:
        return get(self.column("hashes"), col("start") + offset)


def _build_winnowing_schemes(
    lengths: set[int], window: int, gram: int
) -> list[_WinnowingScheme]:
    """Build a winnowing scheme for full windows and prefix-matching schemes for shorter items, bucketed by length."""
    buckets = (
        tuple(bucket)
        for _, bucket in groupby(
            sorted(lengths - {window}), lambda size: min(size, gram).bit_length()
        )
    )
    return [
        *(_WinnowingScheme(bucket, bucket[0], 1) for bucket in buckets),
        _WinnowingScheme((window,), gram, window - gram + 1),
    ]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``passage``, with its ``length`` and the ``item_ids`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_words("text").alias("words")
    )
    length = least(F.size("words"), lit(window))
    starts = sequence(lit(1), F.size("words") - length + 1)
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    windows = items.select(
        "item_id", length.alias("length"), explode(passages).alias("passage")
    )
    item_ids = sort_array(collect_set("item_id"))
    return (
        windows.filter(col("passage") != "")
        .groupBy("passage", "length")
        .agg(item_ids.alias("item_ids"))
    )


def _fingerprint_positions(
    docs: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return one row per word position (``start``), at least one per document, with its selected fingerprints.

    All downstream steps run in a single whole-stage codegen stage, which shares a document's arrays across its
    positions instead of copying them. Avoid higher-order (lambda) functions in those steps.
    """
    rows = docs.select(
        "doc_id", text_key().alias("text_key"), tokenize_words("text").alias("words")
    )
    for scheme in schemes:
        rows = scheme.with_hashes(rows)
    rows = rows.select("*", posexplode_outer("words").alias("start", "word")).fillna(
        0, ["start"]
    )
    fingerprint_cols = {
        scheme.column("fingerprint"): when(scheme.selects(), scheme.fingerprint())
        for scheme in schemes
    }
    return rows.withColumns(fingerprint_cols)


def _find_seeds_by_broadcast(
    docs: DataFrame, known: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Run :func:`_select_seeds` using broadcast joins to avoid a shuffle. The fingerprints must fit in task memory."""
    rows = _fingerprint_positions(docs, schemes)
    for scheme in schemes:
        join_key = scheme.column("fingerprint")
        fingerprints = known.filter(col("shortest") == scheme.lengths[0])
        lookup = fingerprints.select("fingerprint", lit(True)).toDF(
            join_key, scheme.column("hit")
        )
        rows = rows.join(broadcast(lookup), join_key, "left")
    return _select_seeds(rows, schemes)


def _find_seeds_by_shuffle(
    docs: DataFrame, known: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Run :func:`_select_seeds` using shuffle joins, for a benchmark of any size.

    Selected positions are shuffled without their words, and frequent fingerprints are salted. Hits are joined back to
    their document as a single array, bounded by the document's length, and are then extended by every scheme.
    """
    fingerprints = explode(
        array(*(scheme.column("fingerprint") for scheme in schemes))
    ).alias("fingerprint")
    positions = (
        _fingerprint_positions(docs, schemes)
        .select(*DOCUMENT, "start", fingerprints)
        .filter(isnotnull("fingerprint"))
    )
    with_salt_key = positions.withColumn("place", xxhash64(*DOCUMENT, "start"))
    hits = join_lookup(
        with_salt_key,
        known.select("fingerprint"),
        ["fingerprint"],
        "place",
        "left_semi",
    )

    document_key = struct(*DOCUMENT).alias("document")
    hit_starts = hits.groupBy(document_key).agg(collect_set("start").alias("starts"))
    texts = docs.select("doc_id", text_key().alias("text_key"), "text").select(
        document_key, "text"
    )
    joined = texts.join(hit_starts, "document", "left").select(
        "document.*",
        tokenize_words("text").alias("words"),
        coalesce("starts", array()).alias("starts"),
    )
    rows = joined.withColumn("start", explode(array_union("starts", array(lit(0)))))
    is_hit = (col("start") > 0) | array_contains("starts", 0)
    return _select_seeds(
        rows.withColumns({scheme.column("hit"): is_hit for scheme in schemes}), schemes
    )


def _select_seeds(positions: DataFrame, schemes: list[_WinnowingScheme]) -> DataFrame:
    """Select positions matching a benchmark fingerprint, with their context words, plus each document's first position."""
    hits = [col(scheme.column("hit")) for scheme in schemes]
    context_length = max(
        scheme.grams_per_window - 1 + max(scheme.lengths) for scheme in schemes
    )
    context = when(
        reduce(or_, hits), F.slice("words", col("start") + 1, context_length)
    )
    seeds = positions.filter(reduce(or_, hits, col("start") == 0))
    n_words = F.size("words").cast("long")
    return seeds.select(
        *DOCUMENT, n_words.alias("n_words"), "start", *hits, context.alias("context")
    )


def _aggregate_by_document(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate matches per document. Collected arrays are bounded by the document's length and its matched items."""

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    matched_positions = sequence("start", col("start") + col("length") - 1)
    matches_by_doc = matches.groupBy(struct(*DOCUMENT).alias("document")).agg(
        collect_union(matched_positions).alias("hit"),
        collect_union(col("item_ids")).alias("item_ids"),
    )
    rows = documents.withColumn("document", struct(*DOCUMENT)).join(
        matches_by_doc, "document", "left"
    )
    rows = rows.withColumns(
        {name: coalesce(name, array()) for name in ("hit", "item_ids")}
    )
    span_starts = F.filter(
        "hit", lambda position, index: ~get("hit", index - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        "hit", lambda position, index: ~get("hit", index + 1).eqNullSafe(position + 1)
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return rows.select(
        *DOCUMENT,
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
        (F.size("hit") > 0).alias("contaminated"),
    )


# --- Reference implementation in DuckDB SQL, without the optimisations above ------------------------------------------

PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::TEXT AS item_id, {PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id,
        unnest([{{'place': i, 'passage': words[i:i + size - 1]}} FOR i IN range(1, len(words) - size + 2)]) AS found
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(found.place, found.place + size)) AS place
        FROM passages JOIN windows ON found.passage = windows.passage
    )
    GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, coalesce(hits.words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

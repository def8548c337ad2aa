"""Cluster near-duplicate documents without an all-pairs comparison within each LSH bucket.

Shingles are weighted by occurrence count. The probability that two texts match in a signature register equals their
probability Jaccard similarity, which is the ordinary Jaccard similarity when no shingle repeats. See Ertl,
"ProbMinHash" (IEEE TKDE 2022), and Moulton and Jiang, "Maximally consistent sampling" (ICDM 2018).

LSH banding of ProbMinHash signatures hashes similar texts into the same buckets. Candidate pairs are then verified in
three stages, each handling what the previous one left unresolved:

1. Compare every text with the leader (representative) of each of its buckets. This resolves nearly all duplicates.
2. Resolve buckets that still span multiple clusters, e.g. due to shared boilerplate, with exact prefix filtering: group
   texts by their rarest shingles, of which similar texts must share one, and compare them with each group's leader.
3. Compare texts still outside their leader's cluster with the group members that the similarity bounds cannot prune.

The result is equivalent to comparing every pair in every bucket. A leader can appear in a very large number of pairs,
so pairs are only joined to materialized tables, where adaptive query execution splits the skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline_outer,
    isnull,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
    zip_with,
)

from storetally.llm.corpus import (
    broadcast_if_small,
    apply_text_udf,
    text_key,
    sanitize_text,
)
from storetally.llm.text_blocks import (
    HASH_BASE,
    Ragged,
    hash_lowercase_words,
    splitmix64_mix,
    hash_word_windows,
)
from storetally.scaling import connected_components, join_lookup
from storetally.storage import materialize

# Floating-point tolerance: a similarity at most this far below the threshold still counts as a match.
ROUNDING = 1e-9
# Skip exact verification when a pair's estimated similarity is over this many standard errors below the threshold.
STANDARD_ERRORS = 5
# Approximate number of edges contracted per task, and the maximum number of Arrow batches contracted at once.
LINKS_PER_TASK, BATCHES_PER_MERGE = 500_000, 100


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_duplicate_clusters(docs).drop("text_key")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 6 in 100,000 pairs at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def buckets(self, text: Column | str) -> Column:
        """Return one LSH bucket hash per band of the text's signature."""

        def hash_bands(texts: pa.Array) -> dict[str, list]:
            register_hashes = splitmix64_mix(
                self._signatures(texts) + np.arange(self.registers, dtype=np.uint64)
            )
            return {
                "buckets": list(
                    register_hashes.reshape(len(texts), self.bands, -1)
                    .sum(axis=2)
                    .view(np.int64)
                )
            }

        return apply_text_udf(hash_bands, "buckets array<long>", text)["buckets"]

    def sketch(self, text: Column | str) -> Column:
        """Compress the text's signature to one byte per register."""

        def compute_sketches(texts: pa.Array) -> dict[str, list]:
            return {
                "sketch": list(splitmix64_mix(self._signatures(texts)).astype(np.int8))
            }

        return apply_text_udf(compute_sketches, "sketch array<byte>", text)["sketch"]

    def plausible(self, left_sketch: str, right_sketch: str) -> Column:
        """Check whether the fraction of matching registers meets the threshold, allowing for estimation error."""
        num_matches = size(
            array_remove(
                zip_with(left_sketch, right_sketch, lambda x, y: x == y), False
            )
        )
        standard_error = (self.threshold * (1 - self.threshold) / self.registers) ** 0.5
        return (
            num_matches / self.registers
            >= self.threshold - STANDARD_ERRORS * standard_error
        )

    def exact(self, left_text: Column | str, right_text: Column | str) -> Column:
        """Compute the exact probability Jaccard similarity of two texts."""

        def compare_shingles(left: pa.Array, right: pa.Array) -> dict[str, list]:
            jaccard_args = []
            for texts in (left, right):
                shingles, weights = compute_weighted_shingles(texts, self.shingle_words)
                jaccard_args += [
                    shingles.lists(),
                    Ragged(weights, shingles.bounds).lists(),
                ]
            return {"similarity": list(map(probability_jaccard, *jaccard_args))}

        return apply_text_udf(
            compare_shingles, "similarity double", left_text, sanitize_text(right_text)
        )["similarity"]

    def shingles(self, text: Column | str) -> Column:
        """Return a struct of the text's ``total`` weight and arrays of each distinct ``shingle`` and its ``weight``."""

        def extract_shingles(texts: pa.Array) -> dict:
            shingles, weights = compute_weighted_shingles(texts, self.shingle_words)
            return {
                "total": np.bincount(shingles.owners, weights, len(texts)).astype(
                    np.int32
                ),
                "shingle": Ragged(
                    shingles.values.view(np.int64), shingles.bounds
                ).to_arrow(),
                "weight": Ragged(weights.astype(np.int32), shingles.bounds).to_arrow(),
            }

        return apply_text_udf(
            extract_shingles, "total int, shingle array<long>, weight array<int>", text
        )

    def within_reach(self, *profiles: Column) -> Column:
        """Check whether texts can meet the threshold, given their profiles at their rarest shared shingle.

        Their overlap is bounded by the smallest remaining shingle count. If shared shingles make up fractions ``a``
        and ``b`` of their weights, the similarity is at most ``1 / (1 / a + 1 / b - 1)``.
        """
        max_overlap = array_min(array(*(profile["left"] for profile in profiles)))
        return (
            sum(_min_unshared_ratio(profile, max_overlap) for profile in profiles)
            <= 1 / self.threshold - 1 + ROUNDING
        )

    def _signatures(self, texts: pa.Array) -> np.ndarray:
        return compute_minhash_signatures(
            *compute_weighted_shingles(texts, self.shingle_words), self.registers
        )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_key``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    A cluster is a connected component of verified pairs. Its lowest ``doc_id`` is the cluster id and identifies the
    document to keep. Matching ignores case and the type of whitespace, and texts are never truncated. Texts are
    identified by a 64-bit hash, so at ten billion texts a few pairs will be merged by hash collisions.

    Null texts and texts without words form one cluster. Null ids sort last, and ties are broken by the lowest
    ``text_key``. Duplicate rows each get the same result. Empty input produces empty output.
    """
    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    banded = materialize(
        keyed.select("doc_id", "text_key", similarity.buckets("text").alias("buckets"))
    )
    members = materialize(_find_colliding_buckets(banded))
    texts = _sketch_candidates(docs, members, similarity)
    clusters = _ClusterLabels(banded)
    clusters.merge(
        _verified(
            members.select("text_key", col("leader").alias("partner")),
            texts,
            similarity,
        )
    )

    texts = materialize(
        texts.join(_find_unresolved_texts(members, clusters), "text_key", "left_semi")
    )
    prefix_entries = _find_cross_cluster_groups(
        _select_prefix_shingles(texts, similarity), clusters, similarity
    )
    if not prefix_entries.isEmpty():
        clusters.merge(
            _verified(
                _generate_leader_pairs(prefix_entries, similarity), texts, similarity
            )
        )
        prefix_entries = _find_cross_cluster_groups(
            prefix_entries, clusters, similarity
        )
        clusters.merge(
            _verified(
                _generate_remaining_pairs(prefix_entries, similarity), texts, similarity
            )
        )
    return _assign_cluster_ids(banded.drop("buckets"), clusters.labels)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per cluster found by :func:`find_duplicate_clusters`."""
    id_key = xxhash64("doc_id").alias("id_key")
    canonical_keys = materialize(
        find_duplicate_clusters(docs, similarity)
        .filter(col("kept"))
        .select(id_key, "text_key")
    )
    keyed = docs.select(id_key, text_key().alias("text_key"), struct("*").alias("row"))
    return (
        keyed.join(canonical_keys, canonical_keys.columns, "left_semi")
        .dropDuplicates(canonical_keys.columns)
        .select("row.*")
    )


class _ClusterLabels:
    """Track the cluster ``label`` of each matched text. Unmatched texts are singleton clusters."""

    def __init__(self, texts: DataFrame):
        self.labels = texts.select("text_key", col("text_key").alias("label")).limit(0)
        self._links = 0

    def labelled(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.labels, "text_key", "left").withColumn(
            "label", coalesce("label", "text_key")
        )

    def merge(self, links: DataFrame) -> None:
        """Merge the clusters connected by these pairs of texts."""
        num_new_edges = links.count()
        if num_new_edges:
            self._links += num_new_edges
            edges = links.union(self.labels).coalesce(self._links // LINKS_PER_TASK + 1)
            # Each task's star edges depend on row order, so materialize them before any shuffle.
            star_edges = materialize(
                edges.mapInArrow(_contract_local_components, "a long, b long")
            )
            self.labels = (
                connected_components(star_edges)
                .select("node", "component")
                .toDF("text_key", "label")
            )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the lowest node in its local component, avoiding most full-graph iterations."""
    for batch_group in batched(batches, BATCHES_PER_MERGE):
        nodes, endpoints = np.unique(
            np.hstack([np.stack(batch.columns) for batch in batch_group]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"a": nodes[roots], "b": nodes})


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter (``text_key``, ``partner``) pairs by their sketch-estimated similarity, then by exact similarity."""
    pairs = pairs.filter(col("text_key") != col("partner")).distinct()
    partners = texts.select(
        col("text_key").alias("partner"), col("sketch").alias("partner_sketch")
    )
    with_sketches = pairs.join(partners, "partner").join(texts, "text_key")
    candidates = with_sketches.filter(similarity.plausible("sketch", "partner_sketch"))

    partners = texts.select(
        col("text_key").alias("partner"), col("text").alias("partner_text")
    )
    exact_similarity = similarity.exact("text", "partner_text").alias("similarity")
    scored_pairs = materialize(
        candidates.join(partners, "partner").select(
            "text_key", "partner", exact_similarity
        )
    )
    return scored_pairs.filter(
        col("similarity") >= similarity.threshold - ROUNDING
    ).drop("similarity")


def _find_colliding_buckets(banded: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct texts. Exact duplicates collapse to their lowest id."""
    members = banded.select("doc_id", "text_key", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("text_key").alias("leader"),
        F.max("text_key").alias("last"),
        count("*").alias("rows"),
    )
    colliding_buckets = materialize(
        buckets.filter(col("leader") != col("last")).drop("last")
    )
    colliding_members = join_lookup(
        members, colliding_buckets, ["bucket"], "doc_id", frequency="rows"
    )
    return colliding_members.groupBy("text_key", "bucket", "leader").agg(
        F.min("doc_id").alias("doc_id")
    )


def _sketch_candidates(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the deduplicated texts of the bucket members, with their sketches."""
    candidate_keys = broadcast_if_small(
        members.select(xxhash64("doc_id", "text_key").alias("document")).distinct()
    )
    keyed = docs.select(
        xxhash64("doc_id", text_key()).alias("document"),
        text_key().alias("text_key"),
        "text",
    )
    texts = keyed.join(candidate_keys, "document", "left_semi").dropDuplicates(
        ["document", "text_key"]
    )
    return materialize(
        texts.select("text_key", "text", similarity.sketch("text").alias("sketch"))
    )


def _find_unresolved_texts(members: DataFrame, clusters: _ClusterLabels) -> DataFrame:
    """Return text keys in buckets spanning multiple clusters. Two-text buckets were already compared and are skipped."""
    buckets = (
        clusters.labelled(members)
        .groupBy("bucket")
        .agg(_has_multiple_clusters(), count("*").alias("rows"))
    )
    unresolved_buckets = materialize(
        buckets.filter(col("several") & (col("rows") > 2)).select("bucket")
    )
    return members.join(unresolved_buckets, "bucket", "left_semi").select("text_key")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: keep each shingle that could be the rarest one its text shares with a similar text.

    If a shingle is the rarest shared one, all rarer shingles are unshared. Each entry's ``profile`` holds the number of
    shingles from that one onward (``left``), their extra occurrences (``repeats``) and the text's ``total`` weight.
    """
    shingle_arrays = texts.select(
        "text_key", similarity.shingles("text").alias("listed")
    ).select("text_key", "listed.*")
    shingles = shingle_arrays.select(
        "text_key", "total", inline_outer(arrays_zip("shingle", "weight"))
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    with_frequency = join_lookup(
        shingles, shared_shingles, ["shingle"], "text_key", frequency="texts"
    )

    frequency_window = Window.partitionBy("text_key").orderBy(desc("texts"), "shingle")
    remaining = row_number().over(frequency_window)
    repeats = F.sum(col("weight") - 1).over(frequency_window)
    profile = struct(remaining.alias("left"), repeats.alias("repeats"), "total").alias(
        "profile"
    )
    return materialize(
        with_frequency.select("shingle", "text_key", profile).filter(
            similarity.within_reach(col("profile"))
        )
    )


def _min_unshared_ratio(profile: Column, overlap: Column) -> Column:
    """Return a lower bound on a text's ratio of unshared to shared weight, given ``overlap`` shared shingles."""
    return profile["total"] / (overlap + profile["repeats"]) - 1


def _find_cross_cluster_groups(
    entries: DataFrame, clusters: _ClusterLabels, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate entries of shingles spanning multiple clusters, with their ``leader`` (lowest unshared ratio)."""
    entries = clusters.labelled(entries.select("shingle", "text_key", "profile"))
    unshared_ratio = _min_unshared_ratio(col("profile"), col("profile.left"))
    leader = F.min(
        struct(unshared_ratio.alias("slack"), "text_key", "label", "profile")
    ).alias("leader")
    groups = entries.groupBy("shingle").agg(leader, _has_multiple_clusters())
    groups = materialize(groups.filter(col("several")).drop("several"))
    can_meet_threshold = (
        1 + unshared_ratio + col("leader.slack") <= 1 / similarity.threshold + ROUNDING
    )
    return materialize(entries.join(groups, "shingle").filter(can_meet_threshold))


def _exclude_leader_cluster(entries: DataFrame) -> DataFrame:
    return entries.filter(col("label") != col("leader.label"))


def _generate_leader_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = _exclude_leader_cluster(entries).filter(
        similarity.within_reach(col("profile"), col("leader.profile"))
    )
    return candidates.select("text_key", col("leader.text_key").alias("partner"))


def _generate_remaining_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-cluster pairs that could meet the threshold, excluding the leader pairs already compared.

    The bound is evaluated once per distinct profile, since even a group with many duplicates has only a few profiles.
    """
    entries = entries.filter(col("text_key") != col("leader.text_key"))
    partners = entries.select("shingle", "profile", "text_key", "label").toDF(
        "shingle", "other", "partner", "its_label"
    )
    profiles = materialize(partners.select("shingle", "other").distinct())
    can_meet_threshold = similarity.within_reach(col("profile"), col("other"))
    candidates = (
        _exclude_leader_cluster(entries)
        .join(profiles, "shingle")
        .filter(can_meet_threshold)
    )
    is_canonical_pair = (col("its_label") == col("leader.label")) | (
        col("its_label") < col("label")
    )
    return (
        candidates.join(partners, ["shingle", "other"])
        .filter(is_canonical_pair)
        .select("text_key", "partner")
    )


def _has_multiple_clusters() -> Column:
    return (F.min("label") != F.max("label")).alias("several")


def _assign_cluster_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(rows, labels, ["text_key"], "doc_id", "left")
    labelled = materialize(labelled.withColumn("label", coalesce("label", "text_key")))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    cluster_stats = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    with_stats = join_lookup(
        labelled,
        materialize(cluster_stats.filter(col("rows") > 1)),
        ["label"],
        "doc_id",
        "left",
        "rows",
    )
    canonical_key = coalesce("first", sort_key)
    return with_stats.select(
        "doc_id",
        "text_key",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("rows", lit(1)).alias("class_size"),
        (canonical_key == sort_key).alias("kept"),
    )


# --- Signatures and exact similarity (executor side) ------------------------------------------------------------------


def compute_weighted_shingles(
    texts: pa.Array, length: int
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct lowercase shingles as sorted hashes, with weights. A short text is one shingle."""
    words = hash_lowercase_words(texts)
    hashes, is_shingle_start = hash_word_windows(words, length)
    is_shingle_start[words.bounds[:-1][words.sizes > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    return Ragged(hashes[starts], np.searchsorted(starts, words.bounds)).tally()


def compute_minhash_signatures(
    shingles: Ragged, weights: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute ProbMinHash signatures, in which each register holds the shingle with the earliest arrival time.

    Each shingle generates arrivals at random registers as a Poisson process, seeded by the shingle, with its weight as
    the rate. It stops once it can no longer improve any of its text's registers, usually after a single arrival.
    Texts without shingles get an all-zero signature.
    """
    num_texts = len(shingles.sizes)
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    hashes = shingles.values
    text_indices = shingles.owners
    prev_elapsed = np.zeros(len(weights))
    total_draws = 0
    while len(hashes):
        # Very short texts need many arrivals per shingle, so increase the number of draws per iteration.
        num_draws = total_draws // 3 + 1
        random_bits = splitmix64_mix(
            hashes
            + np.uint64(HASH_BASE)
            * np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        intervals = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2**40)
        intervals[0] += prev_elapsed
        elapsed = np.cumsum(intervals, axis=0) if num_draws > 1 else intervals
        arrival_times = elapsed / weights
        register_indices = text_indices * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )

        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        min_indices = np.nonzero(arrival_times == min_times[register_indices])
        signatures[register_indices[min_indices]] = hashes[min_indices[1]]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        text_indices = text_indices[active]
        weights = weights[active]
        prev_elapsed = elapsed[-1][active]
        total_draws += num_draws
    return signatures.reshape(num_texts, num_registers)


def probability_jaccard(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Compute the exact probability Jaccard similarity of two sorted shingle sets. Two empty sets have similarity 1.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. After sorting by ``x / y``,
    each inner sum splits into a prefix sum of ``y`` up to ``i`` and a suffix sum of ``x``.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    right_indices = np.minimum(np.searchsorted(right, left), len(right) - 1)
    is_shared = right[right_indices] == left
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    inner_sums = (left_weights.sum() - np.cumsum(x)) / x + (
        right_weights.sum() - y.sum() + np.cumsum(y)
    ) / y
    return float((1 / inner_sums).sum())

"""Sample a corpus to match target source weights, where a document may belong to multiple sources."""

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    from_json,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from storetally.llm.corpus import document_join_condition, text_key, sanitize_text
from storetally.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate number of documents per seeded hash bucket. Bucketing spreads a large source across many tasks.
BUCKET_SIZE = 512
# Documents are repeated evenly as long as the relative error against a bucket's word quota stays within this limit.
TOLERANCE = 0.01
# Default weights, assigned round-robin when no per-source weights are given.
WEIGHT_CYCLE = (1, 2, 3)

Source = str | None
# The sources that a document belongs to.
SourceSet = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a corpus-sized mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = plan_mix(docs, cycle_weights(*WEIGHT_CYCLE))
    joined = plan.documents.join(
        broadcast(plan.quotas), col("sources")[0].eqNullSafe(col("source"))
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken", "source")


@dataclass(frozen=True)
class MixPlan:
    """Per-source quotas and per-document selections for a mix.

    ``quotas`` has one row per ``source`` with its ``source_size``, ``target`` and allocated word count (``routed``).
    ``documents`` has ``doc_id``, ``text_key``, ``sources``, ``size``, the source assigned to each copy (``copies``)
    and the total sampled word count (``taken``).
    """

    quotas: DataFrame
    documents: DataFrame


def cycle_weights(*weights: float) -> Weights:
    """Return a function that assigns these weights round-robin to the sources (code point order, nulls last)."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    source_col: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixPlan:
    """Select whole documents so that per-source word counts follow the weights and total ``share`` of the corpus.

    ``source_col`` holds a source name or an array of names. Documents are aggregated by source set; more than
    ``max_patterns`` distinct sets raises ``ValueError``. A minimum-cost flow allocates words from each set to its
    sources, minimizing repetition and allowing at most ``max_repeats`` copies of a document across all its sources.
    Targets are capped at ``max_repeats`` times the source's size, and the excess is redistributed. If sources overlap
    too much for all targets to be met, ``routed`` is less than ``target``.

    Null is treated as a separate source, and sources without a weight get no allocation. Null and empty texts have
    size 0 and are never selected; long texts are never truncated. Rows are deduplicated on id (null-safe), text and
    sources. The seed breaks all ties, regardless of partitioning. Empty input produces an empty plan.
    """
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    columns = [
        "doc_id",
        text_key().alias("text_key"),
        _source_set_key(docs, source_col).alias("pattern"),
        word_count.alias("size"),
    ]
    doc_sizes = materialize(docs.select(*columns).distinct())
    totals = doc_sizes.groupBy("pattern").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    source_sets = totals.limit(max_patterns + 1).toArrow().sort_by("pattern")
    if len(source_sets) > max_patterns:
        raise ValueError(
            f"documents belong to more than {max_patterns} different sets of sources"
        )

    set_sizes = {
        tuple(json.loads(row["pattern"])): row["words"]
        for row in source_sets.to_pylist()
    }
    quotas, flows = _solve_allocation(set_sizes, weights, share, max_repeats)
    # For each source set, the number of passes (epochs) that each of its sources makes over its documents.
    passes = [
        [words / max(set_sizes[source_set], 1) for words in flow.values()]
        for source_set, flow in flows.items()
    ]
    allocation = source_sets.drop_columns("words").append_column(
        "passes", pa.array(passes, pa.list_(pa.float64()))
    )
    spark = docs.sparkSession
    return MixPlan(
        spark.createDataFrame(quotas),
        _select_documents(
            doc_sizes, spark.createDataFrame(allocation), max_repeats, seed
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan, source_col: str = "source") -> DataFrame:
    """Return one row per selected copy, with the document's columns, a zero-based ``copy_no`` and ``mix_source``.

    Existing columns with either name are replaced. Duplicate rows are dropped before the copies are generated.
    """
    selected = materialize(
        plan.documents.filter(col("taken") > 0).select(
            "doc_id", "text_key", "sources", "copies"
        )
    )
    doc_struct = struct(docs.drop("copy_no", "mix_source")["*"])
    matched = docs.join(
        selected,
        document_join_condition(docs, selected)
        & (_source_set_key(docs, source_col) == to_json(selected["sources"])),
    )
    deduplicated = matched.select(
        doc_struct.alias("row"), selected["*"]
    ).dropDuplicates(["doc_id", "text_key", "sources"])
    return deduplicated.select(
        "row.*", posexplode("copies").alias("copy_no", "mix_source")
    )


def _source_set_key(docs: DataFrame, source_col: str) -> Column:
    """Return a document's sorted, distinct sources as a JSON string."""
    sources = (
        docs[source_col]
        if isinstance(docs.schema[source_col].dataType, ArrayType)
        else array(docs[source_col])
    )
    sources = (
        when(F.size(sources) > 0, sources)
        .otherwise(array(lit(None)))
        .cast("array<string>")
    )
    return to_json(sort_array(array_distinct(sources)))


def _solve_allocation(
    set_sizes: dict[SourceSet, int], weights: Weights, share: float, max_repeats: int
) -> tuple[pa.Table, dict[SourceSet, dict[Source, int]]]:
    source_sizes, allocated = Counter(), Counter()
    for source_set, words in set_sizes.items():
        source_sizes.update(dict.fromkeys(source_set, words))
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = weights(sources) if callable(weights) else weights
    limits = {name: max_repeats * words for name, words in source_sizes.items()}
    targets = compute_source_targets(
        {name: source_weights.get(name, 0) for name in sources},
        limits,
        share * sum(set_sizes.values()),
    )

    flows = allocate_words(
        set_sizes,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )
    for flow in flows.values():
        allocated.update(flow)
    quotas = {
        "source": pa.array(sources, pa.string()),
        "source_size": pa.array([source_sizes[name] for name in sources], pa.int64()),
        "target": pa.array([targets[name] for name in sources], pa.float64()),
        "routed": pa.array([allocated[name] for name in sources], pa.int64()),
    }
    return pa.table(quotas), flows


def _select_documents(
    doc_sizes: DataFrame, allocation: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Sample documents per hash bucket. A source set's buckets use the same sampling rates, so they are independent."""
    joined = doc_sizes.join(broadcast(allocation), "pattern")
    sample_hash = xxhash64(lit(seed), "doc_id", "text_key")
    bucketed = joined.withColumns(
        {
            "draw": sample_hash,
            "lot": pmod(sample_hash, ceil(col("documents") / BUCKET_SIZE)),
        }
    )
    columns = doc_sizes.columns

    def sample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("draw")
        passes = dict(
            zip(json.loads(bucket["pattern"][0].as_py()), bucket["passes"][0].as_py())
        )
        copies = _assign_copies(bucket["size"].to_numpy(), passes, max_repeats)
        return bucket.select(columns).append_column(
            "copies", pa.array(copies, pa.list_(pa.string()))
        )

    schema = doc_sizes.withColumn("copies", lit(None).cast("array<string>")).schema
    sampled = bucketed.groupBy("pattern", "lot").applyInArrow(sample_bucket, schema)
    sources = from_json("pattern", "array<string>")
    sampled_words = col("size") * F.size("copies")
    return sampled.select(
        "doc_id",
        "text_key",
        sources.alias("sources"),
        "size",
        "copies",
        sampled_words.alias("taken"),
    )


class _DocumentCopy(NamedTuple):
    """One copy of a document: its zero-based copy ``number``, word count (``size``) and row in the bucket (``place``)."""

    number: int
    size: int
    place: int


def _assign_copies(
    sizes: np.ndarray, passes: Mapping[Source, float], max_repeats: int
) -> list[list[Source]]:
    """Return the sources assigned to each document. Candidates are ordered by copy number, then by seeded hash."""
    word_counts = sizes.tolist()
    total_words = int(sizes.sum())
    assignments: list[list[Source]] = [[] for _ in word_counts]
    copies = [
        _DocumentCopy(copy_no, size, doc_index)
        for copy_no in range(max_repeats)
        for doc_index, size in enumerate(word_counts)
        if size
    ]
    for source, sampling_rate in passes.items():
        candidates = [
            copy for copy in copies if copy.number >= len(assignments[copy.place])
        ]
        for copy in _select_copies_for_quota(
            candidates, round(sampling_rate * total_words)
        ):
            assignments[copy.place].append(source)
    return assignments


def _select_copies_for_quota(
    candidates: list[_DocumentCopy], quota: int
) -> list[_DocumentCopy]:
    """Select copies whose total word count approximates the quota.

    Prefer selecting every document before repeating any. If a long document prevents this, either select it first,
    displacing shorter documents, or skip it and repeat the shorter ones instead.
    """

    def quota_error(selected: list[_DocumentCopy]) -> int:
        return abs(sum(copy.size for copy in selected) - quota)

    greedy_selection = _first_fit(candidates, quota)
    first_skipped = min(set(candidates).difference(greedy_selection), default=None)
    if first_skipped is None:
        return greedy_selection
    balanced_selection = [
        copy for copy in greedy_selection if copy.number <= first_skipped.number
    ]
    skipped_doc_copies = [
        copy
        for copy in candidates
        if copy.place == first_skipped.place and copy.number <= first_skipped.number
    ]
    other_copies = [copy for copy in candidates if copy.place != first_skipped.place]
    selections = (
        min(balanced_selection, [*balanced_selection, first_skipped], key=quota_error),
        skipped_doc_copies
        + _first_fit(
            other_copies, quota - len(skipped_doc_copies) * first_skipped.size
        ),
        greedy_selection,
    )
    return min(
        selections, key=lambda selected: max(quota_error(selected), TOLERANCE * quota)
    )


def _first_fit(candidates: list[_DocumentCopy], quota: int) -> list[_DocumentCopy]:
    """Select copies in order, skipping any that would exceed the quota."""
    selected = []
    for copy in candidates:
        if copy.size <= quota:
            selected.append(copy)
            quota -= copy.size
    return selected


# --- Word budget allocation: per source, not per document -------------------------------------------------------------

# Number of linear segments per pass used to approximate the convex cost of repeating a source set.
PIECES_PER_PASS = 8


def compute_source_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Split the total by weight, capping each target at its limit and redistributing the excess by weight."""
    targets = dict.fromkeys(weights, 0.0)
    exact_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_budget = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: limits[source] / exact_weights[source]
    ):
        target = min(
            remaining_budget * exact_weights[source] / remaining_weight, limits[source]
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - exact_weights[source],
        )
    return targets


def allocate_words(
    set_sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[SourceSet, dict[Source, int]]:
    """Allocate words from each source set to its sources using a minimum-cost maximum flow.

    Sampling ``f`` words from a set with ``n`` words costs ``f * f / n``, so each pass costs more than the last, and
    ``f`` is capped at ``max_repeats * n``. This curve is modeled as parallel arcs of increasing cost into the set.
    All other arcs have zero cost, so augmenting from these arcs in cost order is equivalent to the successive shortest
    path algorithm.
    """
    demand = dict(quotas)
    flows: dict[Source, dict[SourceSet, int]] = defaultdict(lambda: defaultdict(int))
    blocked: set[SourceSet] = set()
    for segment in range(max_repeats * PIECES_PER_PASS):
        for source_set, size in set_sizes.items():
            capacity = (
                size * (segment + 1) // PIECES_PER_PASS
                - size * segment // PIECES_PER_PASS
            )
            while capacity and source_set not in blocked:
                capacity -= _augment_flow(source_set, capacity, demand, flows, blocked)
    return {
        source_set: {source: flows[source][source_set] for source in source_set}
        for source_set in set_sizes
    }


def _augment_flow(
    start: SourceSet,
    capacity: int,
    demand: dict[Source, int],
    flows: dict[Source, dict[SourceSet, int]],
    blocked: set[SourceSet],
) -> int:
    """Push flow along an augmenting path to a source with unmet demand and return the amount pushed.

    The path may pass through saturated sources by rerouting the flow they receive from other source sets.
    """
    queue = deque([(start, [], [])])
    visited_sets = {start}
    visited_sources = set()
    while queue:
        source_set, forward_arcs, reverse_arcs = queue.popleft()
        for source in source_set:
            if demand[source]:
                amount = min(
                    capacity,
                    demand[source],
                    *(
                        flows[saturated_source][supplier]
                        for saturated_source, supplier in reverse_arcs
                    ),
                )
                demand[source] -= amount
                for arcs, delta in (
                    ([*forward_arcs, (source, source_set)], amount),
                    (reverse_arcs, -amount),
                ):
                    for receiver, supplier in arcs:
                        flows[receiver][supplier] += delta
                return amount
        for source in (
            source for source in source_set if source not in visited_sources
        ):
            visited_sources.add(source)
            for supplier, words in flows[source].items():
                if words and supplier not in visited_sets and supplier not in blocked:
                    visited_sets.add(supplier)
                    queue.append(
                        (
                            supplier,
                            [*forward_arcs, (source, source_set)],
                            [*reverse_arcs, (source, supplier)],
                        )
                    )
    blocked |= visited_sets
    return 0

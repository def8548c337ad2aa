"""Skew-tolerant joins, rankings and deduplication that run in parallel and return exact results.

These utilities are generic and contain no shop-specific logic.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    width_bucket,
    xxhash64,
)

from storetally.columns import collect_in_order
from storetally.storage import checkpoint, materialize

# --- Size estimation for broadcast joins ------------------------------------------------------------------------------
# PySpark has no public API for plan size statistics, so this module reads them from the JVM.


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the on-disk size for stored data, and typically an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to get an accurate size, unless its estimate is already small enough to broadcast.

    Spark estimates an aggregate at roughly the size of its input, regardless of the number of groups.
    """
    return df if fits_broadcast(df) else materialize(df)


# --- Lookup joins on skewed keys --------------------------------------------------------------------------------------

HOT_KEY_SAMPLE_FRACTION = 0.01
STREAM_SALT_BUCKETS = 16
MAX_PUSHDOWN_VALUES = 100


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, or at most one if ``frequency`` is given.

    A small lookup table is broadcast. Otherwise each hot key is salted with the hash of ``salt_by``, using a bucket
    count proportional to its frequency. Frequencies come from the lookup table's ``frequency`` column if given, or
    from a sample of ``df``. They only affect partitioning, never the result.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    if df.isStreaming:
        # A stream cannot be sampled in advance, so every key gets the same number of salt buckets.
        return _salted_join(df, lookup, keys, salt_by, how, lit(STREAM_SALT_BUCKETS))

    if frequency:
        key_counts = lookup.select(*keys, col(frequency).alias("count"))
    else:
        key_counts = (
            df.select(*keys)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*keys)
            .count()
        )
    hot_keys = broadcast(checkpoint(_find_hot_keys(key_counts)))
    df, lookup = (side.join(hot_keys, keys, "left") for side in (df, lookup))
    return _salted_join(df, lookup, keys, salt_by, how, coalesce("_splits", lit(1)))


def push_down_key_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Pre-filter a stored table before joining it to the single-column ``keys_df``.

    The filter is only applied when there are few distinct keys. It is pushed down to the Parquet scan, which can then
    skip files and pages that do not contain them.
    """
    (key,) = keys_df.columns
    values = [value for (value,) in keys_df.distinct().take(MAX_PUSHDOWN_VALUES + 1)]
    return (
        df.filter(col(key).isin(values)) if len(values) <= MAX_PUSHDOWN_VALUES else df
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: str,
    how: str,
    buckets: Column,
) -> DataFrame:
    # Null join keys never match, so spread those rows across all partitions instead of sending them to one task.
    salt_hash = xxhash64(salt_by)
    null_key = reduce(or_, map(isnull, keys))
    salted = df.withColumn(
        "_salt", when(null_key, salt_hash).otherwise(pmod(salt_hash, buckets))
    ).drop("_splits")
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), buckets - 1))
    ).drop("_splits")
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys whose row count exceeds a quarter of an average shuffle partition.

    ``_splits`` is the number of salt buckets needed to bring each key within that threshold.
    There can be at most four hot keys per shuffle partition, so the result is safe to broadcast.
    """
    target_buckets = 4 * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = ceil(
        try_divide(
            col("count") * target_buckets, key_counts.agg(F.sum("count")).scalar()
        )
    )
    return (
        key_counts.withColumn("_splits", buckets)
        .filter(col("_splits") > 1)
        .drop("count")
    )


# --- Top-N and row numbering without unbounded single-partition sorts -------------------------------------------------
# Every sort order should end with a unique tiebreaker, so that numbering is deterministic across task retries.

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle
    (``WindowGroupLimit``), so a skewed group is not sent to a single task in full.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    non_key_cols = (name for name in df.columns if name not in keys)
    return ranked.filter(col("rank") <= limit).select(*keys, "rank", *non_key_cols)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, name: str = "rank", within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, globally or per group of non-null ``within`` keys, for groups of any size.

    Rows are range-partitioned and sorted in parallel. A row's number is its position in its partition plus the row
    counts of the preceding partitions; the checkpoint ensures both use the same partitioning. Sampling the range
    boundaries takes an extra pass over the input, so checkpoint it first if it is expensive to compute.
    """
    ranges = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    indexed = checkpoint(
        ranges.withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )

    sizes = indexed.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.max("_at").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets = sizes.select(
        *within, "_range", (cumulative_count - col("_last")).alias("_shift")
    )
    # Without groups there is one offset per partition. With groups, no join key has more rows than one partition.
    joined = indexed.join(
        materialize_if_large(offsets) if within else broadcast(offsets),
        [*within, "_range"],
    )
    return joined.select(*df.columns, (col("_at") + col("_shift")).alias(name))


def collect_ordered_lists(
    df: DataFrame,
    key: str,
    element: Column,
    position: str,
    name: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """For each key, compute ``sums`` and collect its elements into an array sorted by a unique integer ``position``.

    Elements are bucketed by position range, so collecting and sorting is distributed across the cluster. The final
    aggregation only concatenates the sorted chunks, but each resulting array is one row and must fit in one task.
    """
    sums, num_buckets = sums or {}, int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = df.agg(
        struct(F.min(position).alias("low"), F.max(position).alias("high"))
    ).scalar()
    chunk_id = width_bucket(position, bounds["low"], bounds["high"], num_buckets).alias(
        "_chunk"
    )
    chunks = (
        df.select("*", chunk_id)
        .groupBy(key, "_chunk")
        .agg(
            *(F.sum(value).alias(alias) for alias, value in sums.items()),
            collect_in_order(element, position).alias(name)
        )
    )
    return chunks.groupBy(key).agg(
        *(F.sum(alias).alias(alias) for alias in sums),
        flatten(collect_in_order(name, "_chunk")).alias(name)
    )


# --- Deduplication for keys with any number of versions or duplicates -------------------------------------------------


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key; null keys form one group.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key; see :func:`latest_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same key are identical.

    Streaming deduplication shuffles all rows for a key to one task, so each Arrow batch is deduplicated locally first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


# --- Single evaluation and parallelism for expensive expressions, such as JSON parsing --------------------------------

# Spark's default minimum and maximum file split sizes, in bytes.
SMALLEST_SPLIT = 4 * 2**20
LARGEST_SPLIT = 128 * 2**20


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter on that column.
    Wrapping it in ``explode`` blocks that predicate pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_if_needed(
    df: DataFrame, key: str, min_bytes: int = SMALLEST_SPLIT
) -> DataFrame:
    """Repartition an input stored in only a few row groups so that it uses every core.

    Inputs up to ``min_bytes`` are not worth a shuffle, and large inputs already have enough partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not min_bytes < estimate_size_bytes(df) < num_cores * LARGEST_SPLIT:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df if non_empty_partitions * 2 > num_cores else df.repartition(num_cores, key)
    )


# --- Connected components by iterative graph contraction --------------------------------------------------------------
# The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every node connected to another node by an edge (``a``, ``b``).

    Each component is labelled with one of its node IDs. Each iteration maps every node to the highest-priority node
    among itself and its neighbours, then drops self-loops. The graph shrinks by a constant factor per iteration, so
    even a long chain converges in a logarithmic number of iterations. Every iteration is materialized to the shared
    scratch directory.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for iteration in count():
        if mappings and edges.isEmpty():
            break
        mapping = materialize(_select_best_neighbours(edges, iteration))
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", "b", mapping), "b", "a", mapping)
        )

    labels = mappings.pop()
    while mappings:
        labels = materialize(
            _relabel_nodes(mappings.pop(), "component", "node", labels)
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _select_best_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Select a representative for each node from among itself and its neighbours.

    Even iterations pick the lowest ID, which contracts a star centred on its lowest node in one step.
    Odd iterations pick the lowest hash, which breaks up chains.
    """

    def priority(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration)) if iteration % 2 else col(node_col)

    preferred_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), preferred_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", priority("offer")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, salt_by: str, labels: DataFrame
) -> DataFrame:
    lookup = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    joined = join_lookup(df, lookup, [node_col], salt_by, "left")
    return joined.withColumn(node_col, coalesce("_label", node_col)).drop("_label")

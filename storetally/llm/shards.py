"""Batched aggregation and lookup of 64-bit keys, for corpora with roughly as many keys as words.

A shuffle costs far more per row than per array element, so each task hash-partitions its keys into shards and emits
one row of arrays per shard, as in the batched n-gram requests of Brants et al. (EMNLP 2007). The number of shards
scales with the number of keys, which bounds the keys a task holds in memory while processing a shard.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storetally.llm.text_blocks import run_start_mask, splitmix64_mix

KEYS_PER_SHARD = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

Batches = Iterator[pa.RecordBatch]


def compute_num_shards(spark: SparkSession, num_keys: int) -> int:
    """Return the shard count for ``num_keys`` distinct keys, no lower than the number of shuffle partitions."""
    return max(
        ceil(num_keys / KEYS_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Arrow batch size limit, for steps whose rows contain large arrays.

    Such rows fill each batch to the limit, and a task holds several copies of a batch in off-heap memory.
    """
    previous_limit = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, previous_limit)


def partition_by_key(
    num_shards: int, key: np.ndarray, **value_cols: np.ndarray
) -> dict[str, pa.Array]:
    """Hash-partition keys and their values into Arrow columns with one row per non-empty shard.

    Each row has the ``shard`` ID, a ``key`` array and an int array for each value column.
    """
    shard_ids = (splitmix64_mix(key.view(np.uint64)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    offsets = np.append(shard_starts, len(order)).astype(np.int32)
    flat_cols = {"key": key.view(np.int64)} | {
        name: values.astype(np.int32) for name, values in value_cols.items()
    }
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in flat_cols.items()
    }
    return {"shard": pa.array(shard_ids[order[shard_starts]], pa.int64()), **list_cols}


def sum_by_key(sharded_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`partition_by_key` to one row per ``key``, summing each value column."""
    value_names = sharded_df.drop("shard", "key").columns

    def sum_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        group_ids, keys = pd.factorize(combined["key"].to_numpy())
        sums = (
            np.bincount(group_ids, combined[name].to_numpy()).astype(np.int64)
            for name in value_names
        )
        return pa.record_batch([keys, *sums], combined.schema)

    def aggregate_shard(batches: Batches) -> Batches:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(
                pa.record_batch(
                    {
                        name: batch[name].flatten().cast(pa.int64())
                        for name in ("key", *value_names)
                    }
                )
            )
            pending_rows += len(buffer[-1])
            if pending_rows > KEYS_PER_SHARD:
                buffer, pending_rows = [sum_batches(buffer)], 0
        yield sum_batches(buffer)

    return _map_shards(
        sharded_df,
        aggregate_shard,
        ", ".join(f"{name} long" for name in ("key", *value_names)),
    )


def lookup_sharded_keys(
    requests_df: DataFrame, lookup_df: DataFrame, num_shards: int
) -> DataFrame:
    """Join sharded keys to a lookup table with one row per ``key`` and integer value columns.

    ``requests_df`` is the output of :func:`partition_by_key` with a ``place`` array, plus the requesting ``block``.
    Each result row has its ``block``, the ``place`` of every matched key, and an array for each lookup value column.
    """
    value_names = lookup_df.drop("key").columns
    value_fields = ", ".join(f"{name} array<int>" for name in value_names)

    def partition_lookup(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                partition_by_key(
                    num_shards,
                    **{name: batch[name].to_numpy() for name in ("key", *value_names)},
                )
            )

    def join_shard(batches: Batches) -> Batches:
        lookup_batches, index = [], None
        for batch in batches:
            # Lookup rows have a null block, so they sort before the requests.
            num_lookup_rows = batch["block"].null_count
            lookup_batches += [batch[:num_lookup_rows]] if num_lookup_rows else []
            if not lookup_batches or num_lookup_rows == len(batch):
                continue
            if index is None:
                lookup = pa.concat_batches(lookup_batches)
                index, values = pd.Index(lookup["key"].flatten().to_numpy()), [
                    lookup[name].flatten() for name in value_names
                ]
            keys = batch["key"][num_lookup_rows:]
            positions = batch["place"][num_lookup_rows:].flatten()
            lookup_indices = index.get_indexer(keys.flatten().to_numpy())
            hits, offsets = np.flatnonzero(lookup_indices >= 0), keys.offsets.to_numpy()
            hit_offsets = np.searchsorted(hits, offsets - offsets[0]).astype(np.int32)
            matched_cols = [
                positions.take(hits),
                *(column.take(lookup_indices[hits]) for column in values),
            ]
            list_cols = (
                pa.ListArray.from_arrays(hit_offsets, items) for items in matched_cols
            )
            yield pa.record_batch(
                [batch["block"][num_lookup_rows:], *list_cols],
                ["block", "place", *value_names],
            )

    sharded_lookup_df = lookup_df.mapInArrow(
        partition_lookup, f"shard long, key array<long>, {value_fields}"
    )
    combined_df = sharded_lookup_df.unionByName(requests_df, allowMissingColumns=True)
    return _map_shards(
        combined_df,
        join_shard,
        f"block long, place array<int>, {value_fields}",
        "block",
    )


def _map_shards(
    sharded_df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Call ``func`` once per shard, streaming in the shard's rows sorted by ``sort_cols``."""

    def split_by_shard(batches: Batches) -> Batches:
        for batch in batches:
            shard_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
            )

    def map_partition(batches: Batches) -> Batches:
        for _, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from func(shard_batches)

    return (
        sharded_df.repartition("shard")
        .sortWithinPartitions("shard", *sort_cols)
        .mapInArrow(map_partition, schema)
    )

"""Test sharded aggregation and key lookups against in-memory reference results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_zip, col, inline

from storetally.llm.shards import (
    KEYS_PER_SHARD,
    sum_by_key,
    partition_by_key,
    lookup_sharded_keys,
    compute_num_shards,
)
from tests.support import collect_sorted_tuples

RNG = np.random.default_rng(0)
BLOCKS = [
    np.concatenate([RNG.integers(-150, 150, size), np.full(size // 2, 7)])
    for size in (400, 0, 1, 900)
]


def make_block_keys_df(spark, num_shards, position_col):
    """Return a DataFrame of each block's sharded keys, with their positions in the block in `position_col`."""
    tables = (
        pa.table(
            partition_by_key(num_shards, keys, **{position_col: np.arange(len(keys))})
        )
        for keys in BLOCKS
    )
    tables_with_block_id = (
        table.append_column("block", pa.repeat(block_id, len(table)))
        for block_id, table in enumerate(tables)
    )
    return spark.createDataFrame(
        pa.concat_tables(tables_with_block_id).combine_chunks()
    )


@pytest.mark.parametrize("shards", [1, 1_000])
def test_sums_and_lookups_are_independent_of_sharding_and_batching(
    spark, configure, shards
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    records = [
        (block_id, position, key)
        for block_id, keys in enumerate(BLOCKS)
        for position, key in enumerate(keys.tolist())
    ]
    expected_sums = Counter()
    for _, position, key in records:
        expected_sums[key] += position
    assert dict(
        collect_sorted_tuples(
            sum_by_key(make_block_keys_df(spark, shards, "n").drop("block"))
        )
    ) == dict(expected_sums)

    lookup_df = spark.range(-98, 100, 3).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    matched_df = lookup_sharded_keys(
        make_block_keys_df(spark, shards, "place"), lookup_df, shards
    )
    expected = {
        (block_id, position, key * 2)
        for block_id, position, key in records
        if key in range(-98, 100, 3)
    }
    assert sorted(
        collect_sorted_tuples(
            matched_df.select("block", inline(arrays_zip("place", "double")))
        )
    ) == sorted(expected)


def test_shard_count_scales_with_key_count(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    assert [
        compute_num_shards(spark, num_keys)
        for num_keys in (0, 8 * KEYS_PER_SHARD, 500 * KEYS_PER_SHARD + 1)
    ] == [8, 8, 501]

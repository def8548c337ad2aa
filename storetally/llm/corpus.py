"""What the corpus operators share on the Spark side: identifying, labelling and sampling documents."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storetally.llm.text_blocks import iter_blocks
from storetally.storage import materialize, temporary_table

MAX_BROADCAST_KEYS = 2_000_000


def sanitize_text(text: Column | str = "text") -> Column:
    """The text as every operator sees it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_key(text: Column | str = "text") -> Column:
    """A 64-bit hash of the text. Beside ``doc_id`` it identifies a document even where ids are null or reused."""
    return xxhash64(coalesce(text, lit("")))


def document_join_condition(docs: DataFrame, decisions: DataFrame) -> Column:
    """The condition that joins documents to rows holding their ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(decisions["doc_id"]) & (
        text_key(docs["text"]) == decisions["text_key"]
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, with all their columns, except those whose ``doc_id`` and ``text_key`` are listed."""
    rejected = broadcast_if_small(rejected.select("doc_id", "text_key"))
    return docs.join(rejected, document_join_condition(docs, rejected), "left_anti")


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """One (``doc_id``, ``label``) per document. Null ids and labels are ignored, as are labels that disagree."""
    known = labels.select(
        "doc_id", (col(column).cast("int") != 0).alias("label")
    ).dropna()
    votes = known.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return votes.where(col("label") == col("highest")).drop("highest")


def broadcast_if_small(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Store and count rows of a few numbers each. Within the limit they are broadcast, which spares shuffling texts."""
    stored = materialize(keys)
    return broadcast(stored) if stored.count() <= limit else stored


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    broadcast_up_to: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Every document's ``doc_id``, ``text`` and ``label``, which is null where it has none."""
    known = broadcast_if_small(get_consistent_labels(labels, column), broadcast_up_to)
    return docs.select("doc_id", "text").join(known, "doc_id", "left")


def seeded_sample(rows: DataFrame, keys: list[str], size: int, seed: int) -> DataFrame:
    """At most ``size`` rows, the same ones however the input is partitioned.

    The rows are counted first, so that only about twice as many leave their tasks, however many tasks there are.
    """
    draw = pmod(xxhash64(lit(seed), *keys), lit(2**53)) / 2**53
    likely = rows.where(draw < (2 * size + 100) / max(rows.count(), 1))
    return likely.orderBy(draw, *keys).limit(size)


def find_count_threshold(
    counts: DataFrame, count: str, weight: Column, limit: float
) -> int:
    """A count from which on the rows together weigh no more than the limit. Tied rows are all in or all out."""
    # Eight steps per doubling, so a few hundred rows at most.
    steps = (
        counts.groupBy(floor(8 * log2(count)))
        .agg(F.max(count), F.sum(weight))
        .collect()
    )
    for _, highest, weighed in sorted(steps, key=lambda step: -step[1]):
        limit -= weighed
        if limit < 0:
            return highest + 1
    return 0


def materialize_step(rows: DataFrame) -> DataFrame:
    """Store the result of a step with large shuffles, and let Spark free their files before the next one starts."""
    return _cleanup_shuffle_files(materialize(rows))


@contextmanager
def passing_step(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`finish_step`, for a result that is needed only until the block ends."""
    with temporary_table(rows) as stored:
        yield _cleanup_shuffle_files(stored)


def _cleanup_shuffle_files(stored: DataFrame) -> DataFrame:
    """Spark removes a shuffle's files when its driver collects garbage, which it otherwise does every half hour."""
    # Until another query has run, Spark's listeners may still refer to the finished one.
    stored.isEmpty()
    stored.sparkSession._jvm.System.gc()
    return stored


def apply_text_udf(
    compute: Callable[..., Mapping], fields: str, text: Column | str, *others: Column
) -> Column:
    """A struct column computed from whole texts, a block of them at a time.

    ``compute`` takes Arrow arrays of the texts and the ``others``, and gives an array for each of the ``fields``.
    """
    spark_type = DataType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(spark_type))

    def run(*columns: pa.Array) -> pa.Array:
        structs = [pa.array([], pa.struct(arrow_fields))]
        for block in iter_blocks(*columns):
            values = compute(*block)
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            structs.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(structs)

    run.__name__ = compute.__name__
    return arrow_udf(run, spark_type)(sanitize_text(text), *others)

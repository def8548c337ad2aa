"""Persisted inverted n-gram index that finds candidate entries for bulk substring searches.

Entries are identified by ``rank``. Each n-gram of up to four characters maps to a bitmap of the entries containing it
in an indexed field. A short search is a single n-gram lookup. A longer one intersects the bitmaps of its rarest
n-grams, rarest first. Cost therefore scales with the number of matches rather than searches times entries. Bitmaps of
frequent n-grams are stored in splits that are joined in separate tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from storetally.bitmaps import (
    bit_mask,
    members,
    bitmap_cardinality,
    bitmap_union,
    word_index,
)
from storetally.scaling import join_lookup, push_down_key_filter
from storetally.storage import Warehouse, bloom_filter_options, materialize

MAX_GRAM_LENGTH = 4
INTERSECTED_GRAMS = 3
SPLIT_ENTRIES = 100_000


def extract_ngrams(text: Column, length: int) -> Column:
    """Extract all n-grams of ``length`` code points. A length of zero yields a single empty string for any text."""
    return (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        if length
        else array(lit(""))
    )


@dataclass(frozen=True)
class GramIndex:
    """Index of ``entries`` by rank, per-gram document frequency (``holders``) and ``splits``, and bitmap ``postings``.

    Subclasses set the warehouse table name and verify candidates against their own matching rule.
    """

    TABLE: ClassVar[str]
    SHORTEST_GRAM: ClassVar[int] = 1

    entries: DataFrame
    grams: DataFrame
    postings: DataFrame

    @classmethod
    def write(
        cls,
        ranked: DataFrame,
        fields: Sequence[Column],
        warehouse: Warehouse,
        split_size: int,
    ) -> Self:
        """Index the text ``fields`` of rows with a unique ``rank``, atomically replacing all three index datasets."""
        versions = warehouse[cls.TABLE].versions
        previous_version, folders = versions.current(), []

        def write_and_reload(df: DataFrame, key: str) -> DataFrame:
            folders.append(versions.new_folder())
            df.write.options(**bloom_filter_options(key)).parquet(
                versions.path(folders[-1])
            )
            return warehouse.spark.read.schema(df.schema).parquet(
                versions.path(folders[-1])
            )

        entries = write_and_reload(ranked, "rank")
        texts = entries.select(
            word_index("rank"), bit_mask("rank"), explode(array(*fields)).alias("text")
        )
        lengths = range(cls.SHORTEST_GRAM, MAX_GRAM_LENGTH + 1)
        all_grams = concat(*(extract_ngrams(col("text"), length) for length in lengths))
        bitmaps = materialize(
            texts.withColumn("gram", explode(all_grams))
            .groupBy("gram", "word")
            .agg(bitmap_union())
        )

        frequencies = bitmaps.groupBy("gram").agg(bitmap_cardinality().alias("holders"))
        grams = write_and_reload(
            frequencies.withColumn("splits", ceil(col("holders") / split_size)).orderBy(
                "gram"
            ),
            "gram",
        )
        joined = join_lookup(bitmaps, grams, ["gram"], "word", frequency="holders")
        postings = joined.select(
            "gram", pmod(xxhash64("word"), "splits").alias("split"), "word", "bits"
        )
        index = cls(
            entries,
            grams,
            write_and_reload(postings.orderBy("gram", "split", "word"), "gram"),
        )
        versions.publish(previous_version, folders)
        return index

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Self:
        """Load the latest published version of the index."""
        versions = warehouse[cls.TABLE].versions
        return cls(
            *(
                warehouse.spark.read.parquet(versions.path(name))
                for name in versions.require_current().folders
            )
        )

    def candidates(self, searches: DataFrame, terms: Column) -> DataFrame:
        """Pair each search with every entry that may contain all of its ``terms``.

        ``searches`` must have a single column of distinct values. There are no false negatives, but entries that
        contain only the rarest n-grams are returned as false positives.
        """
        (search_col,) = searches.columns
        plans = materialize(self._rarest_grams(searches, terms))
        postings = push_down_key_filter(
            self.postings, plans.select(explode("rarest.gram").alias("gram"))
        )

        rarest = col("rarest")[0]
        splits = explode(sequence(lit(0), rarest["splits"] - 1))
        matches = plans.withColumns({"gram": rarest["gram"], "split": splits}).join(
            postings, ["gram", "split"]
        )
        bitmaps = postings.select("gram", "word", col("bits").alias("also"))
        for i in range(1, INTERSECTED_GRAMS):
            matches = matches.withColumn("gram", get("rarest", i)["gram"]).join(
                bitmaps, ["gram", "word"], "left"
            )
            intersection = when(isnull("gram"), col("bits")).otherwise(
                col("bits").bitwiseAND(col("also"))
            )
            matches = (
                matches.withColumn("bits", intersection)
                .filter(col("bits") != 0)
                .drop("also")
            )
        return members(matches.select(search_col, "word", "bits"), "rank").join(
            self.entries, "rank"
        )

    def _rarest_grams(self, searches: DataFrame, terms: Column) -> DataFrame:
        """Select the ``rarest`` n-grams of each search, dropping searches with an n-gram that is not in the index."""

        def extract_longest_grams(term: Column) -> Column:
            return when(
                F.length(term) > MAX_GRAM_LENGTH, extract_ngrams(term, MAX_GRAM_LENGTH)
            ).otherwise(array(term))

        (search_col,) = searches.columns
        search_grams = searches.withColumn(
            "gram",
            explode(array_distinct(flatten(transform(terms, extract_longest_grams)))),
        )
        gram_stats = join_lookup(
            search_grams,
            push_down_key_filter(self.grams, search_grams.select("gram")),
            ["gram"],
            search_col,
            "left",
        )
        by_frequency = sort_array(collect_list(struct("holders", "gram", "splits")))
        plans = gram_stats.groupBy(search_col).agg(
            F.slice(by_frequency, 1, INTERSECTED_GRAMS).alias("rarest")
        )
        return plans.filter(col("rarest")[0]["holders"].isNotNull())

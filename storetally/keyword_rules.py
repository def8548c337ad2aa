"""Label text using a keyword rule table of any size.

Keywords are compiled into an Aho-Corasick automaton, which finds all matches, including nested and overlapping ones,
in a single pass over each text. The query plan does not grow with the number of rules. Rules that fit the memory limit
are broadcast to avoid shuffling the texts. Larger tables are sharded, and each shard is cogrouped with each text block.
"""

from math import ceil

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from storetally.chat import deduplicate_messages, extract_messages
from storetally.columns import WHITE_SPACE, null_to_blank, null_to_empty_array
from storetally.inputs import table_schema
from storetally.shared_sql import MESSAGES
from storetally.storage import materialize

# Memory limits for one automaton and one block of texts.
AUTOMATON_BYTES, BLOCK_BYTES = 2**27, 2**25
# Estimated automaton memory per keyword character, and fixed overhead per rule or text.
NODE_BYTES, ROW_BYTES = 48, 200
LAST_PRIORITY = 2**63 - 1

RULE = "struct<priority: bigint, keyword: string, label: string>"
FOUND = pa.list_(
    pa.struct({"priority": pa.int64(), "keyword": pa.string(), "label": pa.string()})
)


def label_by_keywords(
    rows: DataFrame,
    rules: DataFrame,
    text_col: str = "utterance",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add the distinct ``keywords`` found in a text column, sorted by priority, and the first match's ``label``.

    Rules have a ``keyword``, an integer ``priority`` and a ``label``. They sort by ascending priority (nulls last),
    then by keyword. Only the first rule for each keyword applies, and null or empty keywords are ignored. Matching is
    literal and case-sensitive. Null or unmatched text gets an empty list and a null label.
    """
    priority = coalesce(col("priority").cast("bigint"), lit(LAST_PRIORITY)).alias(
        "priority"
    )
    first_rule = F.min(
        struct(priority, "keyword", col("label").cast("string").alias("label"))
    ).alias("rule")
    valid_rules = materialize(
        rules.where(col("keyword") != "")
        .groupBy("keyword")
        .agg(first_rule)
        .select("rule.*")
    )
    rule_bytes = (
        NODE_BYTES * length("keyword").cast("bigint")
        + octet_length(null_to_blank("label"))
        + ROW_BYTES
    )
    num_shards = ceil(
        (valid_rules.agg(F.sum(rule_bytes)).first()[0] or 0) / automaton_bytes
    )

    def compile_rules(rule_table: pa.Table) -> Automaton:
        automaton = Automaton()
        for rule in zip(
            *(rule_table[name].to_pylist() for name in ("priority", "keyword", "label"))
        ):
            automaton.add_word(rule[1], rule)
        automaton.make_automaton()
        return automaton

    def match_rules(automaton: Automaton, texts: pa.Array) -> pa.Array:
        hits_per_text = (
            automaton.iter(text) if text and len(automaton) else ()
            for text in texts.to_pylist()
        )
        return pa.array(
            (list({rule for _, rule in hits}) for hits in hits_per_text), FOUND
        )

    if num_shards <= 1:
        broadcast_automaton = rows.sparkSession.sparkContext.broadcast(
            compile_rules(valid_rules.toArrow())
        )

        def find_keywords(texts: pa.Array) -> pa.Array:
            return match_rules(broadcast_automaton.value, texts)

        matched = rows.withColumn(
            "_found", arrow_udf(find_keywords, f"array<{RULE}>")(text_col)
        )
    else:

        def find_keywords_in_cogroup(texts: pa.Table, rule_table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "_row": texts["_row"],
                    "_found": match_rules(compile_rules(rule_table), texts["text"]),
                }
            )

        rows_with_id = materialize(
            rows.withColumn("_row", monotonically_increasing_id())
        )
        cogroups = _cogroup_texts_and_rules(
            rows_with_id.select("_row", null_to_blank(text_col).alias("text")),
            valid_rules,
            num_shards,
        )
        shard_matches = cogroups.applyInArrow(
            find_keywords_in_cogroup, f"_row bigint, _found array<{RULE}>"
        ).where(size("_found") > 0)
        row_matches = shard_matches.groupBy("_row").agg(
            flatten(collect_list("_found")).alias("_found")
        )
        matched = rows_with_id.join(row_matches, "_row", "left").drop("_row")

    sorted_matches = sort_array(null_to_empty_array("_found"))
    return matched.withColumns(
        {
            "keywords": sorted_matches["keyword"],
            "label": get(sorted_matches, 0)["label"],
        }
    ).drop("_found")


def _cogroup_texts_and_rules(
    texts: DataFrame, rules: DataFrame, num_shards: int
) -> PandasCogroupedOps:
    """Cogroup every text block with every rule shard, keeping both sides bounded in size."""
    num_blocks = ceil(
        (texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1)
        / BLOCK_BYTES
    )

    def hash_bucket(key: str, num_buckets: int) -> Column:
        return pmod(F.hash(key), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    texts = texts.withColumns(
        {"block": hash_bucket("_row", num_blocks), "shard": explode_buckets(num_shards)}
    )
    rules = rules.withColumns(
        {
            "block": explode_buckets(num_blocks),
            "shard": hash_bucket("keyword", num_shards),
        }
    )
    return texts.groupBy("block", "shard").cogroup(rules.groupBy("block", "shard"))


# --- Named queries ----------------------------------------------------------------------------------------------------

MIN_KEYWORD_LENGTH = 2


def product_rules(sales: DataFrame) -> DataFrame:
    """Build one rule per product name token, labelled with its best-selling product. Longer tokens take priority."""
    products = sales.groupBy("product").agg(F.sum("qty").alias("units"))
    tokens = products.withColumn(
        "keyword", explode(split("product", rf"[{WHITE_SPACE}\[\]]+"))
    )
    best_seller = min_by("product", struct(-col("units"), "product")).alias("label")
    rules = (
        tokens.where(length("keyword") >= MIN_KEYWORD_LENGTH)
        .groupBy("keyword")
        .agg(best_seller)
    )
    return rules.withColumn("priority", -length("keyword"))


def chat_product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match product name keywords in chat messages to show which products staff ask about.

    One row per message, with all matched keywords and the best-selling product for the longest one.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    labelled = label_by_keywords(
        extract_messages(deduplicate_messages(messages)), product_rules(sales)
    )
    return labelled.select("message_id", "keywords", col("label").alias("product"))


# --- DuckDB reference query used by the tests -------------------------------------------------------------------------

CHAT_PRODUCT_MENTIONS = rf"""
WITH {MESSAGES}, words AS (
    SELECT product, sum(qty) AS units, unnest(regexp_split_to_array(product, '[\t-\r\x85\pZ\[\]]+')) AS keyword
    FROM stored_sales GROUP BY product
), rules AS (
    SELECT keyword, first(product ORDER BY units DESC, product) AS label FROM words WHERE length(keyword) > 1 GROUP BY 1
)
SELECT message_id,
    coalesce(list(keyword ORDER BY length(keyword) DESC, keyword) FILTER (keyword IS NOT NULL), []) AS keywords,
    first(label ORDER BY length(keyword) DESC, keyword) AS product
FROM messages LEFT JOIN rules ON contains(utterance, keyword) GROUP BY message_id"""

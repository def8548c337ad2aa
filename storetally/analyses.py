"""Parse stored LLM replies into analyses, deduplicated to one per day and subject."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from storetally.columns import (
    decode_list,
    encode_list,
    is_empty_object,
    is_object,
    let,
    null_to_blank,
    null_to_empty_array,
    parse_object,
    strip,
)
from storetally.inputs import filter_report_day, table_schema
from storetally.scaling import (
    latest_per_key,
    repartition_if_needed,
    with_column_evaluated_once,
)
from storetally.shared_sql import REPLIES
from storetally.storage import Warehouse

# --- Extracting and repairing JSON in LLM replies ---------------------------------------------------------------------

FENCE = "```"


def unfence(reply: Column) -> Column:
    """Return the trimmed content of the first fenced code block, or the trimmed reply if it has none."""
    code_block = regexp_replace(get(split(reply, FENCE, 3), 1), r"\Ajson", "")
    return strip(
        when(reply.contains(FENCE), code_block).otherwise(null_to_blank(reply))
    )


def repair_json(text: Column) -> Column:
    """Truncate after the last ``}`` that starts a line and close any unbalanced brackets and braces.

    Returns null if there is no such line. This drops trailing prose after a pretty-printed object, but the result may
    still be invalid JSON.
    """

    def close_brackets(truncated: Column) -> Column:
        def get_missing_brackets(opening: str, closing: str) -> Column:
            unclosed_count = length(replace(truncated, lit(closing))) - length(
                replace(truncated, lit(opening))
            )
            return repeat(lit(closing), unclosed_count)

        return when(
            truncated != "",
            concat(
                truncated,
                get_missing_brackets("[", "]"),
                get_missing_brackets("{", "}"),
            ),
        )

    return let(regexp_extract(text, r"(?s)\A.*\n\}", 0), close_brackets)


# --- Briefings and competitor analyses --------------------------------------------------------------------------------

BRIEFING, COMPETITOR = "briefing", "competitor"

# Array fields of a briefing and their element types.
BRIEFING_LISTS = {
    "weekly_trends": "struct<rank: int, title: string, description: string>",
    "action_items": "struct<priority: int, action: string, reason: string>",
    "optimization_suggestions": "string",
}
BRIEFING_FIELDS = ", ".join(
    [
        "overall_assessment: string",
        *(
            f"{name}: array<{element_type}>"
            for name, element_type in BRIEFING_LISTS.items()
        ),
    ]
)

# String fields of a competitor analysis and their fallback values when the reply cannot be parsed.
COMPETITOR_FALLBACK = {
    "highlight": "분석 데이터 부족",
    "strength": "분석 실패",
    "gap": "",
    "immediate_action": "",
}
COMPETITOR_FIELDS = """
    highlight: string, strength: string, gap: string, immediate_action: string,
    benchmark_products: array<struct<name: string, reason: string>>
"""


def recover_replies(replies: DataFrame) -> DataFrame:
    """Extract each reply's JSON ``document`` and ``status`` (ok, repaired or failed). Only briefings are repaired."""
    text = col("text")

    def tag_if_valid(status: str, document: Column) -> Column:
        return when(
            is_object(document),
            struct(lit(status).alias("status"), document.alias("document")),
        )

    repaired = when(
        col("kind") == BRIEFING,
        let(repair_json(text), lambda candidate: tag_if_valid("repaired", candidate)),
    )
    texts = with_column_evaluated_once(
        repartition_if_needed(replies, "reply_id"), "text", unfence(col("reply"))
    )
    return with_column_evaluated_once(
        texts, "found", coalesce(tag_if_valid("ok", text), repaired)
    ).select(
        "reply_id",
        "kind",
        coalesce("found.status", lit("failed")).alias("status"),
        "found.document",
    )


def _normalize_entries(items: str, *fields: str) -> Column:
    """Return an array field of ``document``, empty if missing, with null elements replaced by structs of nulls."""
    entries = null_to_empty_array(f"document.{items}")
    return transform(
        entries, lambda entry: struct(*(entry[name].alias(name) for name in fields))
    ).alias(items)


def _parse_briefing_json(text: Column) -> Column:
    def parse(candidate: Column) -> Column:
        return parse_object(candidate, BRIEFING_FIELDS)

    return coalesce(parse(text), let(repair_json(text), parse))


def merge_briefing_replies(replies: Column | str) -> Column:
    """Merge the replies to a multi-part briefing into a single reply.

    The assessment and trends come from the first parseable reply. Actions and suggestions are combined across replies
    and deduplicated. If no reply can be parsed, the first is returned unchanged.
    """

    def merge(documents: Column) -> Column:
        summary_fields = (
            get(documents, 0)[name].alias(name)
            for name in ("overall_assessment", "weekly_trends")
        )
        recommendation_fields = (
            array_distinct(flatten(array_compact(documents[name]))).alias(name)
            for name in ("action_items", "optimization_suggestions")
        )
        return when(
            size(documents) > 0,
            to_json(struct(*summary_fields, *recommendation_fields)),
        )

    parsed_replies = array_compact(
        transform(transform(replies, unfence), _parse_briefing_json)
    )
    return coalesce(let(parsed_replies, merge), get(replies, 0))


def briefing_analyses(replies: DataFrame) -> DataFrame:
    """Parse the latest briefing reply per day. An unparseable reply produces an empty analysis."""
    briefings = replies.filter(col("kind") == BRIEFING).select(
        "report_date", "reply_id", "reply"
    )
    texts = with_column_evaluated_once(
        latest_per_key(briefings, ["report_date"], "reply_id"),
        "text",
        unfence(col("reply")),
    )
    return with_column_evaluated_once(
        texts, "document", _parse_briefing_json(col("text"))
    ).select(
        "report_date",
        "reply_id",
        null_to_blank("document.overall_assessment").alias("overall_assessment"),
        _normalize_entries("weekly_trends", "rank", "title", "description"),
        _normalize_entries("action_items", "priority", "action", "reason"),
        null_to_empty_array("document.optimization_suggestions").alias(
            "optimization_suggestions"
        ),
    )


def competitor_analyses(replies: DataFrame) -> DataFrame:
    """Parse the latest competitor reply per day and brand, ignoring ``{}``. Use fallback values if parsing fails."""
    texts = with_column_evaluated_once(
        replies.filter(col("kind") == COMPETITOR), "text", unfence(col("reply"))
    )
    texts = texts.filter(~is_empty_object(col("text"))).select(
        "report_date", null_to_blank("brand").alias("brand"), "reply_id", "text"
    )
    latest = latest_per_key(texts, ["report_date", "brand"], "reply_id")
    parse_failed = col("document").isNull()
    return with_column_evaluated_once(
        latest, "document", parse_object(col("text"), COMPETITOR_FIELDS)
    ).select(
        "report_date",
        "brand",
        "reply_id",
        *(
            when(parse_failed, fallback)
            .otherwise(null_to_blank(f"document.{name}"))
            .alias(name)
            for name, fallback in COMPETITOR_FALLBACK.items()
        ),
        _normalize_entries("benchmark_products", "name", "reason"),
    )


def encode_lists(briefings: DataFrame) -> DataFrame:
    """Serialize the briefing array columns to JSON strings for storage."""
    return briefings.withColumns({name: encode_list(name) for name in BRIEFING_LISTS})


def decode_lists(stored: DataFrame) -> DataFrame:
    """Deserialize the columns encoded by :func:`encode_lists`. Malformed JSON becomes an empty array."""
    return stored.withColumns(
        {
            name: decode_list(col(name), element_type)
            for name, element_type in BRIEFING_LISTS.items()
        }
    )


def get_briefing_for_day(briefings: DataFrame, day: date | None = None) -> DataFrame:
    """Return the briefing for ``day`` (the latest by default), or an empty DataFrame if there is none."""
    return (
        briefings.orderBy(desc("report_date")).limit(1)
        if day is None
        else filter_report_day(briefings, day)
    )


def explode_analysis_items(briefings: DataFrame, competitors: DataFrame) -> DataFrame:
    """Explode analyses into one row per trend, action, suggestion and benchmark product, with its ``position``."""

    def build_items(
        column: str,
        item_type: str,
        number_field: str | None,
        title_field: str | None,
        detail_field: str | None,
    ) -> Column:
        def build_item(entry: Column, index: Column) -> Column:
            return struct(
                lit(item_type).alias("item_type"),
                (index + 1).alias("position"),
                (entry[number_field] if number_field else index + 1).alias("item_no"),
                null_to_blank(entry[title_field] if title_field else entry).alias(
                    "title"
                ),
                (null_to_blank(entry[detail_field]) if detail_field else lit("")).alias(
                    "detail"
                ),
            )

        return transform(column, build_item)

    briefing_items = concat(
        build_items("weekly_trends", "trend", "rank", "title", "description"),
        build_items("action_items", "action", "priority", "action", "reason"),
        build_items("optimization_suggestions", "suggestion", None, None, None),
    )
    competitor_items = build_items(
        "benchmark_products", "benchmark", None, "name", "reason"
    )
    return briefings.select(
        "report_date", lit("").alias("brand"), inline(briefing_items)
    ).unionByName(competitors.select("report_date", "brand", inline(competitor_items)))


# --- Writing and reading the analysis tables --------------------------------------------------------------------------


def upsert_briefing_analyses(replies: DataFrame, warehouse: Warehouse) -> None:
    """Upsert into ``briefing_analysis`` by day, unless a later reply is already stored."""
    warehouse["briefing_analysis"].upsert(
        encode_lists(briefing_analyses(replies)), newer_by="reply_id"
    )


def read_briefing_analyses(warehouse: Warehouse) -> DataFrame:
    """Read the stored briefings and deserialize their array columns."""
    return decode_lists(warehouse["briefing_analysis"].read())


def upsert_competitor_analyses(replies: DataFrame, warehouse: Warehouse) -> None:
    """Upsert into ``competitor_analysis`` by day and brand, unless a later reply is already stored."""
    warehouse["competitor_analysis"].upsert(
        competitor_analyses(replies), newer_by="reply_id"
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def _split_first_and_later_replies(
    replies: DataFrame, kind: str, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    filtered = replies.filter(col("kind") == kind)
    first_reply_ids = filtered.groupBy(*group_keys).agg(
        F.min("reply_id").alias("reply_id")
    )
    return filtered.join(first_reply_ids, "reply_id", "left_semi"), filtered.join(
        first_reply_ids, "reply_id", "left_anti"
    )


def model_reply_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON object from each model reply and flag unrecoverable replies.

    Returns one row per reply, marked ok, repaired or failed. Models often wrap the object in a code fence or in prose.
    """
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    return recover_replies(model_replies)


def briefing_analysis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's first briefing, then upsert the later replies.

    Returns one row per day, read back from the table. If the latest reply is unparseable, the day's analysis is empty.
    """
    warehouse = Warehouse.temporary(spark)
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    for replies in _split_first_and_later_replies(
        model_replies, BRIEFING, ["report_date"]
    ):
        upsert_briefing_analyses(replies, warehouse)
    return read_briefing_analyses(warehouse)


def competitor_analysis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first analysis per day and brand, then upsert the later replies.

    Returns one row per day and brand. Empty JSON objects are ignored, and unparseable replies get fallback values.
    """
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    warehouse = Warehouse.temporary(spark)
    for replies in _split_first_and_later_replies(
        model_replies, COMPETITOR, ["report_date", "brand"]
    ):
        upsert_competitor_analyses(replies, warehouse)
    return warehouse["competitor_analysis"].read()


def latest_analysis(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Get the model's full briefing for ``day``, defaulting to the latest.

    Returns at most one row, containing the assessment, trends, actions and suggestions.
    """
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    briefings = briefing_analyses(model_replies)
    return get_briefing_for_day(briefings, day)


def analysis_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual trends, actions, suggestions and benchmark products from all analyses.

    Returns one row per item with its position, so recommendations can be searched and counted across days.
    """
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    briefings = briefing_analyses(model_replies)
    brand_analyses = competitor_analyses(model_replies)
    return explode_analysis_items(briefings, brand_analyses)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

MODEL_REPLY_RECOVERY = (
    f"WITH {REPLIES} SELECT reply_id, kind, status, document FROM recovered"
)

BRIEFING_ANALYSIS_UPSERT = f"WITH {REPLIES} SELECT * FROM briefings"

LATEST_ANALYSIS = f"WITH {REPLIES} SELECT * FROM briefings QUALIFY report_date = max(report_date) OVER ()"

COMPETITOR_ANALYSIS_UPSERT = f"WITH {REPLIES} SELECT * FROM competitor_analyses"


def _unnest_with_position_sql(table: str, items: str) -> str:
    return f"(SELECT *, generate_subscripts({items}, 1)::INT AS position, unnest({items}) AS entry FROM {table})"


ANALYSIS_ITEMS = f"""
WITH {REPLIES}, items(report_date, brand, item_type, position, item_no, title, detail) AS (
    SELECT report_date, '', 'trend', position, entry.rank, entry.title, entry.description
    FROM {_unnest_with_position_sql("briefings", "weekly_trends")}
    UNION ALL SELECT report_date, '', 'action', position, entry.priority, entry.action, entry.reason
    FROM {_unnest_with_position_sql("briefings", "action_items")}
    UNION ALL SELECT report_date, '', 'suggestion', position, position, entry, ''
    FROM {_unnest_with_position_sql("briefings", "optimization_suggestions")}
    UNION ALL SELECT report_date, brand, 'benchmark', position, position, entry.name, entry.reason
    FROM {_unnest_with_position_sql("competitor_analyses", "benchmark_products")}
)
SELECT * REPLACE (coalesce(title, '') AS title, coalesce(detail, '') AS detail) FROM items"""

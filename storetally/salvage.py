"""Recover complete JSON values from truncated model replies instead of discarding the whole reply.

A regex tokenizes the reply, so brackets and quotes inside strings are treated as text. A fold over the tokens maintains
a stack of pending closing brackets and snapshots it after each complete value. Both steps run in the JVM, without a
shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    struct,
    substr,
    substring,
    when,
)

from storetally.analyses import upsert_briefing_analyses, upsert_competitor_analyses
from storetally.inputs import table_schema
from storetally.scaling import repartition_if_needed, with_column_evaluated_once
from storetally.storage import Warehouse, materialize

WHOLE = "whole"
SALVAGED = "salvaged"
FAILED = "failed"

# JSON token patterns, per RFC 8259. Each match must start where the previous one ended.
STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
SPACE = " \t\r\n"
TOKEN = rf"\G(?:[{SPACE}]++|[{{}}\[\],:]|{STRING}|{NUMBER}|true|false|null)"

# Parser states. FIRST_* allow an empty array or object; AFTER_NUMBER marks a number that may be truncated.
VALUE, FIRST_VALUE, KEY, FIRST_KEY, COLON, AFTER_VALUE, AFTER_NUMBER, NOTHING = range(8)


def _build_parser_state(
    expected: Column | int,
    owed: Column,
    read: Column,
    saved: Column,
    saved_owed: Column,
) -> Column:
    """Build the parser state struct.

    ``owed`` is the stack of pending closing brackets, innermost first, and ``read`` is the character offset.
    ``saved`` and ``saved_owed`` are the offset and stack at the last complete value.
    """
    fields = {
        "expected": lit(expected),
        "owed": owed,
        "read": read,
        "saved": saved,
        "saved_owed": saved_owed,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _consume_token(state: Column, token: Column) -> Column:
    expected = state["expected"]
    stack = state["owed"]
    offset = state["read"] + length(token)

    def starts_with_any(characters: str) -> Column:
        return lit(characters).contains(substring(token, 1, 1))

    def advance(next_expected: Column | int, closing_bracket: str = "") -> Column:
        # Any valid token after a number confirms that the number was not truncated.
        snapshot = (
            when(expected == AFTER_NUMBER, state[current_field]).otherwise(
                state[saved_field]
            )
            for current_field, saved_field in (
                ("read", "saved"),
                ("owed", "saved_owed"),
            )
        )
        return _build_parser_state(
            next_expected,
            concat(lit(closing_bracket), stack) if closing_bracket else stack,
            offset,
            *snapshot,
        )

    def complete_value(next_stack: Column) -> Column:
        return _build_parser_state(
            when(next_stack == "", NOTHING).otherwise(AFTER_VALUE),
            next_stack,
            offset,
            offset,
            next_stack,
        )

    expects_value = expected.isin(VALUE, FIRST_VALUE)
    follows_value = expected.isin(AFTER_VALUE, AFTER_NUMBER)
    can_close = follows_value | expected.isin(FIRST_VALUE, FIRST_KEY)
    return (
        when(expected == NOTHING, state)
        .when(
            starts_with_any(SPACE),
            advance(when(follows_value, AFTER_VALUE).otherwise(expected)),
        )
        .when(expected.isin(KEY, FIRST_KEY) & starts_with_any('"'), advance(COLON))
        .when((expected == COLON) & (token == ":"), advance(VALUE))
        .when(
            follows_value & (token == ","),
            advance(when(stack.startswith("}"), KEY).otherwise(VALUE)),
        )
        .when(
            can_close & stack.startswith(token), complete_value(substr(stack, lit(2)))
        )
        .when(expects_value & starts_with_any('"tfn'), complete_value(stack))
        .when(expects_value & starts_with_any("-0123456789"), advance(AFTER_NUMBER))
        .when(expects_value & (token == "{"), advance(FIRST_KEY, "}"))
        .when(expects_value & (token == "["), advance(FIRST_VALUE, "]"))
        .otherwise(state.withField("expected", lit(NOTHING)))
    )


def salvage_json(reply: Column) -> Column:
    """Parse the JSON object starting at the first ``{`` and return a struct of ``status`` and ``document``.

    A valid object is ``whole``. A truncated or malformed one is ``salvaged``: the text up to its last complete value is
    kept and any open brackets are closed. With no complete value, the status is ``failed`` and the document is null.
    """
    text = when(reply.contains("{"), substr(reply, instr(reply, "{"))).otherwise("")

    def build_result(state: Column) -> Column:
        has_value = state["saved"] > 0
        status = (
            when(~has_value, FAILED)
            .when(state["saved_owed"] == "", WHOLE)
            .otherwise(SALVAGED)
        )
        document = when(
            has_value, concat(left(text, state["saved"]), state["saved_owed"])
        )
        return struct(status.alias("status"), document.alias("document"))

    initial_state = _build_parser_state(VALUE, lit(""), lit(0), lit(0), lit(""))
    return aggregate(
        regexp_extract_all(text, lit(TOKEN), 0),
        initial_state,
        _consume_token,
        build_result,
    )


def salvage_replies(replies: DataFrame) -> DataFrame:
    """Add ``status`` and ``document`` columns by applying :func:`salvage_json` to each ``reply``."""
    parsed = with_column_evaluated_once(
        repartition_if_needed(replies, "reply_id"), "_found", salvage_json(col("reply"))
    )
    return parsed.withColumns(
        {name: col("_found")[name] for name in ("status", "document")}
    ).drop("_found")


def store_salvaged_analyses(replies: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Upsert the analyses, using the recovered JSON for truncated replies, and return reply counts by status."""
    salvaged = materialize(
        salvage_replies(replies).withColumn("reply", coalesce("document", "reply"))
    )
    upsert_briefing_analyses(salvaged.select(*replies.columns), warehouse)
    upsert_competitor_analyses(salvaged.select(*replies.columns), warehouse)
    return dict(salvaged.groupBy("status").count().collect())


# --- Named queries ----------------------------------------------------------------------------------------------------


def model_reply_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover all complete JSON values from model replies, including replies truncated by the output limit.

    Returns one row per reply, with a status (whole, salvaged or failed) and a document that is valid JSON or null.
    """
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    return salvage_replies(model_replies).select(
        "reply_id", "kind", "status", "document"
    )

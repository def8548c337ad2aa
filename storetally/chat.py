"""Parse, route and classify the requests logged by the staff chatbot."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from storetally.columns import (
    SHOP_TIME_ZONE,
    contains_any,
    local_date,
    blank_to_null,
    null_to_blank,
    parse_object,
    render,
    strip,
    translate_code,
)
from storetally.inputs import table_schema
from storetally.products import SEASON_NAMES
from storetally.scaling import (
    drop_exact_duplicates,
    fits_broadcast,
    join_lookup,
    materialize_if_large,
    with_column_evaluated_once,
)
from storetally.shared_sql import MESSAGES, ROUTED_MESSAGES
from storetally.storage import Warehouse, materialize

# --- Intent classification and year and season extraction -------------------------------------------------------------

IntentRules = Mapping[str, Sequence[str]]

FREE_FORM = "free_form"

# Keywords for each intent, with intents in priority order.
INTENT_RULES: IntentRules = {
    "stock": ("재고", "입고", "출고", "상품코드", "창고"),
    "delivery": (
        "배송대기",
        "배송 대기",
        "발송대기",
        "발송 대기",
        "아직 안 보낸",
        "안보낸",
        "미발송",
    ),
    "products": (
        "베스트셀러",
        "TOP 상품",
        "탑 상품",
        "시즌 인기",
        "시즌별",
        "연도별",
        "잘 팔리는",
        "잘팔리는",
        "인기 아이템",
        "인기아이템",
        "인기 상품",
        "인기상품",
        "많이 팔린",
        "많이팔린",
        "판매 순위",
        "판매순위",
        "어떤 상품",
        "어떤상품",
        "뭐가 잘",
        "뭐가잘",
    ),
    "shop": ("매출", "주문", "판매", "결제", "객단가", "AOV", "aov", "몇건"),
    "ads": (
        "광고",
        "ROAS",
        "roas",
        "로아스",
        "CPA",
        "cpa",
        "캠페인",
        "클릭",
        "노출",
        "CTR",
        "ctr",
        "전환",
    ),
    "competitor": ("경쟁", "벤치마킹", "트렌드"),
    "briefing": ("브리핑", "요약", "전체", "리포트", "보고", "현황"),
}


def classify_intent(text: Column, rules: IntentRules = INTENT_RULES) -> Column:
    """Return the first intent with a case-sensitive keyword match in the text, or ``free_form`` if none matches."""
    matches = [
        when(contains_any(text, keywords), intent) for intent, keywords in rules.items()
    ]
    return coalesce(*matches, lit(FREE_FORM))


def extract_year(text: Column) -> Column:
    """Return the first number from 2000 to 2099 found anywhere in the text, or null."""
    return blank_to_null(regexp_extract(text, "20[0-9]{2}", 0)).cast("int")


def extract_season(text: Column) -> Column:
    """Return the season mentioned in the text, or null.

    Korean names take precedence over English names, and ties are broken by calendar order.
    """
    season_keywords = [
        *SEASON_NAMES.items(),
        *((season, season) for season in SEASON_NAMES),
    ]
    return coalesce(
        *(when(text.contains(keyword), season) for season, keyword in season_keywords)
    )


def period_label(year: Column, season: Column) -> Column:
    """Format a year and season as a label such as ``2024년 봄``; either may be null."""
    return concat_ws(
        " ", render("{year}년", year=year), translate_code(season, SEASON_NAMES)
    )


# --- Message parsing and routing --------------------------------------------------------------------------------------

SETUP = "setup"
BLOCKED = "blocked"
EMPTY = "empty"
ANSWER = "answer"
UNKNOWN_USER = "unknown"

# Parse both fields as variants because a string field would silently coerce a JSON number to a string.
PAYLOAD_FIELDS = "userRequest: struct<utterance: variant, user: struct<id: variant>>"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate logged requests. Redelivered messages are exact duplicates."""
    return messages.select("message_id", "received_at", "payload").distinct()


def extract_messages(messages: DataFrame) -> DataFrame:
    """Extract the sender and trimmed ``utterance`` from each request, defaulting missing or non-string values."""

    def string_or_null(value: Column) -> Column:
        # Strings are the only JSON values that can be cast to binary.
        return value.try_cast("binary").cast("string")

    utterance = col("request.userRequest.utterance")
    user_id = col("request.userRequest.user.id")
    return with_column_evaluated_once(
        messages, "request", parse_object(col("payload"), PAYLOAD_FIELDS)
    ).select(
        "message_id",
        "received_at",
        coalesce(string_or_null(user_id), lit(UNKNOWN_USER)).alias("user_id"),
        strip(null_to_blank(string_or_null(utterance))).alias("utterance"),
    )


def classify_messages(
    questions: DataFrame, rules: IntentRules = INTENT_RULES
) -> DataFrame:
    """Add an ``intent`` column based on keyword matching."""
    return with_column_evaluated_once(
        questions, "intent", classify_intent(col("utterance"), rules)
    )


def allowed_route() -> Column:
    """Return the route for a question from an allowlisted sender."""
    return when(col("utterance") == "", EMPTY).otherwise(ANSWER)


def route_messages(questions: DataFrame, allowed_users: DataFrame) -> DataFrame:
    """Add a ``route`` column: setup if the allowlist is empty, otherwise blocked, empty or answer."""
    allowlist = materialize_if_large(
        allowed_users.select(strip("user_id").alias("user_id"))
        .filter(col("user_id") != "")
        .distinct()
    )
    if allowlist.isEmpty():
        return questions.withColumn("route", lit(SETUP))
    if not (questions.isStreaming or fits_broadcast(allowlist)):
        # Detecting skewed user IDs scans the questions again, so materialize them to avoid reparsing.
        questions = materialize(questions)
    joined = join_lookup(
        questions,
        allowlist.withColumn("allowed", lit(True)),
        ["user_id"],
        "message_id",
        "left",
    )
    route = when(col("allowed").isNull(), BLOCKED).otherwise(allowed_route())
    return joined.select(*questions.columns, route.alias("route"))


def routed_questions(
    messages: DataFrame, allowed_users: DataFrame, rules: IntentRules = INTENT_RULES
) -> DataFrame:
    """Return deduplicated requests with their sender, utterance, route and intent."""
    return classify_messages(
        route_messages(extract_messages(deduplicate_messages(messages)), allowed_users),
        rules,
    )


def blocked_senders(routed: DataFrame) -> DataFrame:
    """Return the message count and the first and last message timestamps for each blocked sender."""
    return (
        routed.filter(col("route") == BLOCKED)
        .groupBy("user_id")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def tag_message_periods(questions: DataFrame) -> DataFrame:
    """Add the ``year`` and ``season`` mentioned in each question, and a combined ``period_label``."""
    text = col("utterance")
    tagged = questions.withColumns(
        {"year": extract_year(text), "season": extract_season(text)}
    )
    return tagged.withColumn("period_label", period_label(col("year"), col("season")))


def intent_counts(
    messages: DataFrame,
    allowed_users: DataFrame,
    rules: IntentRules = INTENT_RULES,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Count distinct messages per day, route and intent, for batch or streaming input.

    Deduplication runs after parsing, so a streaming query shuffles narrow rows and keeps only IDs in state.
    """
    routed = classify_messages(
        route_messages(extract_messages(messages), allowed_users), rules
    )
    labels = routed.select(
        "message_id",
        local_date("received_at", tz).alias("message_date"),
        "route",
        "intent",
    )
    return (
        drop_exact_duplicates(labels, "message_id")
        .groupBy(*labels.columns[1:])
        .agg(count("*").alias("messages"))
    )


def route_chat(questions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``routed_messages`` with each request's route and intent, and rebuild ``blocked_senders``."""
    table = warehouse["routed_messages"]
    table.replace(questions)
    routed = table.read()
    warehouse["blocked_senders"].replace(blocked_senders(routed))
    return routed


# --- Text classifier that suggests intents for questions with no keyword match ----------------------------------------

GRAM_LENGTHS = (2, 3)
# N-grams are hashed, so the model size is independent of the corpus size.
FEATURES = 2**15


def _with_features(texts: DataFrame) -> DataFrame:
    """Add hashed character n-gram features, which suit Korean because particles attach to words and spacing varies."""
    padded = concat(lit(" "), lower("utterance"), lit(" "))
    ngrams = concat(
        *(
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in GRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True
    )
    return hashing_tf.transform(texts.withColumn("grams", ngrams))


def suggest_intents(questions: DataFrame, train_before: datetime) -> DataFrame:
    """Predict intents with a naive Bayes model trained on keyword-labelled questions from before ``train_before``.

    Later labelled questions form the ``test`` split. Training and scoring use distinct utterances,
    with training examples weighted by frequency.
    """
    split = when(col("intent") == FREE_FORM, "unlabelled").when(
        col("received_at") < train_before, "train"
    )
    dataset = materialize(
        questions.filter(col("utterance") != "").select(
            "message_id",
            split.otherwise("test").alias("split"),
            col("intent").alias("keyword_intent"),
            "utterance",
        )
    )
    training = dataset.filter(col("split") == "train")
    # Safe to collect: there is at most one value per keyword rule.
    intents = sorted(
        intent for (intent,) in training.select("keyword_intent").distinct().collect()
    )
    if not intents:
        null_predictions = {
            "predicted_intent": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return dataset.drop("utterance").withColumns(null_predictions)

    label = (
        (array_position(lit(intents), col("keyword_intent")) - 1)
        .cast("double")
        .alias("label")
    )
    model = NaiveBayes(smoothing=0.1, weightCol="count").fit(
        _with_features(training.groupBy("utterance", label).count())
    )

    predictions = model.transform(
        _with_features(dataset.select("utterance").distinct())
    ).select(
        "utterance",
        get(lit(intents), col("prediction").cast("int")).alias("predicted_intent"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
    return join_lookup(
        dataset, materialize(predictions), ["utterance"], "message_id"
    ).drop("utterance")


# --- Named queries ----------------------------------------------------------------------------------------------------

TRAIN_BEFORE = datetime(2025, 4, 1, tzinfo=UTC)


def chat_message_routing(
    spark: SparkSession, data_dir: str, rules: IntentRules = INTENT_RULES
) -> DataFrame:
    """Check each request's sender against the allowlist and classify its intent by keyword.

    One row per distinct message, with a ``route`` of setup, blocked, empty or answer. Blocked senders are recorded.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    routed = route_chat(
        routed_questions(messages, allowed_users, rules), Warehouse.temporary(spark)
    )
    return routed.select("message_id", "user_id", "utterance", "route", "intent")


def message_period_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each question with the year and season it mentions.

    One row per distinct message, regardless of sender. Best-seller questions are answered for the tagged period.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    questions = extract_messages(deduplicate_messages(messages))
    return tag_message_periods(questions).select(
        "message_id", "year", "season", "period_label"
    )


def chat_intent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions per day, route and intent.

    One row per combination, with each message counted once. The streaming query of the same name updates these
    counts incrementally.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    return intent_counts(messages, allowed_users)


def chat_intent_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a classifier on keyword-labelled questions and predict an intent for every question.

    One row per non-empty question. Predictions for the ``unlabelled`` split help identify missing keywords.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    questions = extract_messages(deduplicate_messages(messages))
    return suggest_intents(classify_messages(questions), train_before)


# --- Equivalent DuckDB SQL, used as the reference in tests ------------------------------------------------------------

CHAT_MESSAGE_ROUTING = f"WITH {ROUTED_MESSAGES} SELECT message_id, user_id, utterance, route, intent FROM routed"

CHAT_INTENT_COUNTS = f"WITH {ROUTED_MESSAGES} SELECT message_date, route, intent, count(*) AS messages FROM routed GROUP BY ALL"

MESSAGE_PERIOD_TAGS = f"WITH {MESSAGES} SELECT * FROM periods"

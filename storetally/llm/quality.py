"""Rule-based and model-based document quality filtering, built on shared text statistics.

:func:`evaluate_quality_rules` rejects documents using heuristic rules and an isolation forest (Liu, Ting and Zhou,
ICDM 2008), which treats points that can be isolated in few random splits as anomalies.

:func:`score_quality` predicts the probability that a document is good using a factorisation machine (Rendle, ICDM
2010) over word, text structure and metadata features.
"""

import logging
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from storetally.llm.corpus import (
    get_consistent_labels,
    apply_text_udf,
    seeded_sample,
    text_key,
    without,
)
from storetally.llm.text_blocks import (
    Ragged,
    TextBlock,
    hash_lowercase_words,
    run_start_mask,
    splitmix64_mix,
    hash_word_windows,
)
from storetally.llm.training import ScoreHistogram, Weights, optimize_with_adam, sigmoid
from storetally.scaling import first_per_key
from storetally.storage import materialize

log = logging.getLogger(__name__)

MIN_GOOD_SCORE = 0.3


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the heuristic rules and the isolation forest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    evaluated_df = evaluate_quality_rules(docs, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the 20% split marked ``held_out``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(docs, labels.filter(~held_out), metadata=["n_chars"])
    scores_df = score_quality(docs, model)
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


# --- Text statistics and length-normalised ratios ---------------------------------------------------------------------

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Byte values in each character class. A non-ASCII character is counted as a letter, by its leading UTF-8 byte.
CHARACTER_CLASSES = {
    "word_chars": [
        byte
        for byte in range(256)
        if chr(byte) not in string.whitespace and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_punctuation": list(string.punctuation.encode()),
    "n_digits": list(string.digits.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_letters": [*string.ascii_letters.encode(), *range(0xC0, 0x100)],
}
WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_echo_words",
    "n_plain_words",
)
COUNTS = (*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_CLASSES)


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` statistics for each text. All counts are zero for a text with no words.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words in a 5-gram that occurs at least twice in the text, ``n_echo_words`` words equal to the previous word,
    and ``n_plain_words`` words with no trailing ASCII punctuation. Words and lines are compared by 64-bit hashes.
    """
    block, num_texts = TextBlock(texts), len(texts)
    word_starts, word_ends = block.word_spans()
    line_starts, line_ends = block.line_spans()
    non_blank = np.searchsorted(word_starts, line_ends) > np.searchsorted(
        word_starts, line_starts
    )
    words, lines = block.hashed(
        (word_starts, word_ends), (line_starts[non_blank], line_ends[non_blank])
    )

    byte_bins = (
        np.repeat(np.arange(num_texts) * 256, np.diff(block.offsets)) + block.data
    )
    byte_counts = np.bincount(byte_bins, minlength=num_texts * 256).reshape(
        num_texts, 256
    )
    is_unpunctuated = ~np.isin(
        block.data[word_ends - 1], CHARACTER_CLASSES["n_punctuation"]
    )
    row_ids = words.owners
    repeats_previous = ~(run_start_mask(words.values) | run_start_mask(row_ids))
    return {
        "n_words": words.sizes,
        "n_distinct_words": words.tally()[0].sizes,
        "n_repeat_words": np.bincount(
            row_ids[_in_repeated_window(words)], minlength=num_texts
        ),
        "n_echo_words": np.bincount(row_ids[repeats_previous], minlength=num_texts),
        "n_plain_words": np.bincount(row_ids[is_unpunctuated], minlength=num_texts),
        "n_lines": lines.sizes,
        "n_dup_lines": lines.sizes - lines.tally()[0].sizes,
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in CHARACTER_CLASSES.items()
        },
    }


def compute_text_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return one row of length-normalised ratios per text, each approximately in [0, 1]."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    return np.column_stack(
        [
            *(
                counts[name] / n_chars
                for name in CHARACTER_CLASSES
                if name != "word_chars"
            ),
            *(
                counts[name] / n_words
                for name in ("n_repeat_words", "n_echo_words", "n_plain_words")
            ),
            counts["n_dup_lines"] / n_lines,
            counts["n_words"] / n_chars,
            np.log1p(counts["n_distinct_words"]) / np.log1p(n_words),
        ]
    )


def _in_repeated_window(words: Ragged) -> np.ndarray:
    hashes, is_full_window = hash_word_windows(words, REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    keys = (
        hashes
        + np.repeat(
            splitmix64_mix(np.arange(len(words.sizes), dtype=np.uint64)), words.sizes
        )
    )[starts]
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered


# --- Quality rules and threshold calibration --------------------------------------------------------------------------


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the heuristic rules, the isolation forest and threshold calibration.

    The forest is fitted on a sample of at most ``trees * rows_per_tree`` rows of statistics. The calibrated threshold
    may reject at most a fraction ``max_good_loss`` of the documents labelled good. If no document is labelled bad,
    calibration is not possible and ``default_threshold`` is used.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    trees: int = 100
    rows_per_tree: int = 256
    max_good_loss: float = 0.01
    default_threshold: float = 0.7
    seed: int = 0


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's text statistics with the ``base_failed``, ``anomaly``, ``threshold`` and ``kept`` columns.

    ``base_failed`` flags too few words or too much repetition. Among the remaining documents, an isolation forest is
    fitted on those labelled good (non-zero), and the threshold is chosen to best separate the labelled classes.

    Null text is treated as empty and fails the rules. Texts are never truncated, and length alone is not anomalous.
    Rows are evaluated on their text only, so duplicate rows and rows with a null id each get a result. Null and
    conflicting labels are ignored, and other columns are not read. An anomaly score equal to the threshold is rejected.
    Fitting requires at least two good documents; otherwise a warning is logged, ``anomaly`` is 0 and only the
    heuristic rules apply. Empty input returns an empty DataFrame.
    """
    counts_col = apply_text_udf(
        count_statistics, ", ".join(f"{name} long" for name in COUNTS), "text"
    )
    counts_df = docs.select(
        "doc_id", text_key().alias("text_key"), counts_col.alias("counts")
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    fails_rules = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    stats_df = materialize(
        counts_df.select("doc_id", "text_key", "counts.*").withColumn(
            "base_failed", fails_rules
        )
    )

    passed_df = stats_df.filter(~col("base_failed"))
    anomaly_score, threshold = _fit_calibrated_forest(
        passed_df, get_consistent_labels(labels, label_col), rules
    )
    scored_df = stats_df.withColumns(
        {"anomaly": anomaly_score, "threshold": lit(threshold)}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < threshold)
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter out the rows rejected by :func:`evaluate_quality_rules`, leaving the rest unchanged."""
    return without(
        docs,
        evaluate_quality_rules(docs, labels, label_col, rules).filter(~col("kept")),
    )


def _fit_calibrated_forest(
    stats_df: DataFrame, labels: DataFrame, rules: QualityRules
) -> tuple[Column, float]:
    labelled_df = stats_df.join(labels, "doc_id")
    sample_size = rules.trees * rules.rows_per_tree
    inliers_df = seeded_sample(
        labelled_df.filter(col("label")),
        ["text_key", "doc_id"],
        sample_size,
        rules.seed,
    )
    examples = inliers_df.select(*COUNTS).toArrow()
    if len(examples) < 2:
        log.warning(
            "%d documents are labelled good, so there is no forest; only the fixed rules apply",
            len(examples),
        )
        return lit(0.0), rules.default_threshold
    forest = IsolationForest.grow(
        _counts_to_ratios(*examples.columns),
        rules.trees,
        rules.rows_per_tree,
        rules.seed,
    )

    @arrow_udf("double")
    def score_anomalies(*counts: pa.Array) -> pa.Array:
        chunks = np.array_split(_counts_to_ratios(*counts), len(counts[0]) // 512 + 1)
        return pa.array(np.concatenate([forest.anomaly(chunk) for chunk in chunks]))

    anomaly_score = score_anomalies(*COUNTS)
    histogram = ScoreHistogram.of(labelled_df, anomaly_score, ~col("label"), 0.0, 1.0)
    if histogram.positives.any():
        return anomaly_score, histogram.best_threshold(
            max_false_rate=rules.max_good_loss
        )
    return anomaly_score, rules.default_threshold


def _counts_to_ratios(*counts: pa.Array) -> np.ndarray:
    return compute_text_ratios(
        {name: column.to_numpy() for name, column in zip(COUNTS, counts)}
    )


# --- Isolation forest -------------------------------------------------------------------------------------------------

# Lower bound on a node's feature range (features are ratios), so that a point just outside a very narrow range is
# not isolated.
MIN_FEATURE_RANGE = 0.05


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as (tree, node) arrays; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    ``low`` and ``high`` are the minimum and maximum of a node's split feature over its ``size`` training samples.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    @classmethod
    def grow(
        cls, samples: np.ndarray, num_trees: int, samples_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample. Requires at least two samples per tree."""
        rng = np.random.default_rng(seed)
        sample_size = min(samples_per_tree, len(samples))
        depth = int(np.ceil(np.log2(samples_per_tree)))
        shape = (num_trees, 2 ** (depth + 1) - 1)
        feature = rng.integers(samples.shape[1], size=shape)
        split_fraction = rng.random(shape)
        low = np.full(shape, samples.max())
        high = np.full(shape, samples.min())
        size = np.zeros(shape, int)

        sample_idx = np.concatenate(
            [
                rng.choice(len(samples), sample_size, replace=False)
                for _ in range(num_trees)
            ]
        )
        tree = np.repeat(np.arange(num_trees), sample_size)
        node = np.zeros(num_trees * sample_size, int)
        for _ in range(depth + 1):
            node_idx = (tree, node)
            values = samples[sample_idx, feature[node_idx]]
            np.add.at(size, node_idx, 1)
            np.minimum.at(low, node_idx, values)
            np.maximum.at(high, node_idx, values)
            split_value = low + split_fraction * (high - low)
            node = 2 * node + 1 + (values > split_value[node_idx])
        return cls(feature, split_value, low, high, size)

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]. Inliers score about 0.5 or less, and shorter paths score higher.

        The training data may contain only inliers. Had a sample outside a node's range been included, the split would
        have isolated it with probability gap / (gap + range), so its expected path length is discounted accordingly.
        """
        num_trees, num_nodes = self.size.shape
        rows = np.arange(len(samples))[:, None]
        root_offsets = np.arange(num_trees) * num_nodes
        node = np.zeros((len(samples), num_trees), int)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        feature_range = np.maximum(self.high - self.low, MIN_FEATURE_RANGE)
        for _ in range(num_nodes.bit_length() - 1):
            node_idx = root_offsets + node
            survival_prob *= self.size.take(node_idx) > 1
            path_length += survival_prob
            values = samples[rows, self.feature.take(node_idx)]
            gap = np.maximum(
                np.maximum(
                    self.low.take(node_idx) - values, values - self.high.take(node_idx)
                ),
                0,
            )
            survival_prob /= 1 + gap / feature_range.take(node_idx)
            node = 2 * node + 1 + (values > self.cut.take(node_idx))
        path_length += survival_prob * _average_path_length(self.size).take(
            root_offsets + node
        )
        return 2 ** (-path_length.mean(axis=1) / _average_path_length(self.size[0, 0]))


def _average_path_length(num_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``num_samples`` samples."""
    n = np.maximum(num_samples, 2)
    return np.where(
        num_samples > 2,
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        num_samples == 2,
    )


# --- Factorisation machine --------------------------------------------------------------------------------------------

# Word, metadata and structure features occupy disjoint index ranges, in that order.
WORD_FEATURES = 2**15
METADATA_FEATURES = 2**10
STRUCTURE_FEATURES = 2**8
NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + STRUCTURE_FEATURES
# Number of evenly spaced knots. Each statistic is interpolated between the two nearest, allowing non-linear effects.
NUM_LEVELS = 9
BATCH_ROWS = 96
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine weights (``bias``, per-feature ``linear`` and ``factors``) and input metadata columns."""

    weights: Weights
    metadata: tuple[str, ...] = ()

    def logits(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        """Compute the log odds for each row, in time linear in its number of features."""
        return self._forward(features, values)[0]

    def gradients(
        self, features: Ragged, values: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean logistic loss over the batch."""
        logits, terms, sums = self._forward(features, values)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        row_ids = features.owners
        grad_linear = grad_logits[row_ids] * values
        grad_factors = (sums[row_ids] - terms).T * grad_linear
        return {
            "bias": grad_logits.sum(keepdims=True),
            "linear": np.bincount(features.values, grad_linear, NUM_FEATURES),
            "factors": np.column_stack(
                [
                    np.bincount(features.values, grad, NUM_FEATURES)
                    for grad in grad_factors
                ]
            ),
        }

    def _forward(
        self, features: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = features.bounds[:-1]
        terms = self.weights["factors"].take(features.values, axis=0) * values[:, None]
        sums = np.add.reduceat(terms, starts)
        # Sum of pairwise interactions = (square of the sum - sum of the squares) / 2.
        interactions = (
            (sums * sums).sum(axis=1)
            - np.add.reduceat(np.einsum("ij,ij->i", terms, terms), starts)
        ) / 2
        linear = np.add.reduceat(
            self.weights["linear"][features.values] * values, starts
        )
        return self.weights["bias"] + linear + interactions, terms, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> QualityModel:
    """Fit on a seeded sample of at most ``max_rows`` labelled documents; a non-zero label means good.

    ``metadata`` lists additional feature columns. Numeric columns are bucketed by magnitude, other columns are treated
    as categorical, and null is its own category. Null and conflicting labels are ignored. With no labels, every score
    is 0.5.
    """
    matched_labels = get_consistent_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    inputs_df = docs.select(
        "doc_id", "text", _metadata_features(docs, metadata).alias("metadata")
    )
    sampled_df = inputs_df.join(
        broadcast(seeded_sample(matched_labels, ["doc_id"], max_rows, seed)), "doc_id"
    )

    def encode(texts: pa.Array, metadata_features: pa.Array) -> dict[str, pa.Array]:
        features, values = _extract_features(texts, metadata_features)
        return {
            "features": features.to_arrow(),
            "values": Ragged(values, features.bounds).to_arrow(),
        }

    encoded = apply_text_udf(
        encode, "features array<int>, values array<float>", "text", col("metadata")
    )
    # Deduplicate on doc_id: ids may not be unique, so the join alone does not bound the sample size.
    examples_df = first_per_key(sampled_df, ["doc_id"], text_key()).select(
        "doc_id", "label", encoded.alias("row")
    )
    sample = examples_df.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    return QualityModel(_train(sample, rank, steps, seed), tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that it would be labelled good.

    The score depends only on the full text and the model's metadata columns, so identical rows get identical scores.
    Duplicate rows and rows with a null id each get a result. Null text is treated as empty. Empty input returns an
    empty DataFrame.
    """

    def score(texts: pa.Array, metadata_features: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": sigmoid(
                model.logits(*_extract_features(texts, metadata_features)).astype(float)
            )
        }

    scored = apply_text_udf(
        score, "score double", "text", _metadata_features(docs, model.metadata)
    )
    return docs.select("doc_id", scored["score"].alias("score"))


def _metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_feature(col_name: str) -> Column:
        value = col(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = F.round(asinh(value))
        return WORD_FEATURES + pmod(
            xxhash64(lit(col_name), value), lit(METADATA_FEATURES)
        )

    return array(*map(hash_feature, metadata)).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the sparse feature indices and values for each text. Word weights are L2-normalised per text."""
    words = hash_lowercase_words(texts)
    words, counts = Ragged(
        (words.values % np.uint64(WORD_FEATURES)).astype(np.int32), words.bounds
    ).tally()
    word_weights = np.log1p(counts)
    word_weights /= np.repeat(
        np.sqrt(np.bincount(words.owners, word_weights**2, len(texts))), words.sizes
    )

    stats = count_statistics(texts)
    log_lengths = [np.log1p(stats[name]) / 10 for name in ("n_words", "n_lines")]
    scaled = np.clip(
        np.column_stack([np.sqrt(compute_text_ratios(stats)), *log_lengths]), 0, 1
    ) * (NUM_LEVELS - 1)
    lower_knot = np.minimum(scaled.astype(int), NUM_LEVELS - 2)
    knot_ids = (
        WORD_FEATURES
        + METADATA_FEATURES
        + np.arange(scaled.shape[1]) * NUM_LEVELS
        + lower_knot
    )
    metadata_ids = metadata.flatten().to_numpy().reshape(len(texts), -1)

    extra_ids = np.hstack([knot_ids, knot_ids + 1, metadata_ids])
    extra_values = np.hstack(
        [lower_knot + 1 - scaled, scaled - lower_knot, np.ones(metadata_ids.shape)]
    )
    insert_idx = np.repeat(words.bounds[:-1], extra_ids.shape[1])
    features = Ragged.of_sizes(
        np.insert(words.values, insert_idx, extra_ids.ravel()),
        words.sizes + extra_ids.shape[1],
    )
    return features, np.insert(word_weights, insert_idx, extra_values.ravel()).astype(
        np.float32
    )


def _train(sample: pa.Table, rank: int, steps: int, seed: int) -> Weights:
    shapes = {"bias": 1, "linear": NUM_FEATURES, "factors": (NUM_FEATURES, rank)}
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    if not len(sample):
        return weights
    rng = np.random.default_rng(seed)
    weights["factors"] += rng.normal(0, 0.02, shapes["factors"])
    model, (rows,) = QualityModel(weights), sample.combine_chunks().to_batches()

    def compute_gradients() -> Weights:
        batch = rows.take(rng.integers(len(rows), size=BATCH_ROWS))
        features = Ragged(
            batch["features"].flatten().to_numpy(), batch["features"].offsets.to_numpy()
        )
        grads = model.gradients(
            features, batch["values"].flatten().to_numpy(), np.asarray(batch["label"])
        )
        return {
            name: grads[name].astype(np.float32) + WEIGHT_DECAY * weights[name]
            for name in weights
        }

    optimize_with_adam(weights, compute_gradients, steps, LEARNING_RATE)
    return weights


# --- Rule statistics in DuckDB SQL ------------------------------------------------------------------------------------

RULE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'place': i, 'passage': words[i:i + 4]} FOR i IN range(1, len(words) - 3)]) AS found
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS words
    FROM (
        SELECT doc_id, unnest(range(found.place, found.place + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, found.passage) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)"""

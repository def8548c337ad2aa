"""Detect and redact credentials, using regex rules for high-confidence matches and a classifier for the rest.

Regexes locate both definite secrets and candidates; offsets are in code points and end-exclusive. A character-level
convolutional neural network (CNN) then scores each full candidate together with its left and right context.

The network is trained on findings: rows of ``left``, ``value`` and ``right`` text with an ``is_secret`` label. When no
reviewed findings are available, rules weakly label some of the corpus's own candidates. Synthetic credentials and hard
negatives, inserted into corpus excerpts, cover the types missing from the corpus. None of those credentials is real.
"""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline_outer,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from storetally.llm.corpus import apply_text_udf, seeded_sample, text_key, sanitize_text
from storetally.llm.text_blocks import Ragged
from storetally.llm.training import ScoreHistogram, Weights, optimize_with_adam, sigmoid
from storetally.storage import materialize


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a SHA-256 digest of the rule matches.

    Offsets cover the full regex match, so an assignment starts at its key name.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        sort_keys = (
            span.match_start,
            array_position(lit([*RULES, LEARNED]), span.kind),
            span.end,
        )
        return struct(
            *sort_keys,
            concat_ws(":", span.kind, span.match_start, span.end).alias("entry"),
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")

    return scan_secrets(docs, bootstrap_secret_model(docs)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


# --- Rule matching and candidate extraction ---------------------------------------------------------------------------

# Secret kind -> (pattern, minimum secret length). The secret is the last capture group, or else the full match.
RULES = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}

# Candidates: long tokens with a digit or a case change, values assigned to credential-like keys, and URL passwords.
# The lookbehind anchors matching at the start of a token; otherwise a long separator line would take quadratic time.
LONG_TOKEN = re.compile(r"(?a)(?<![\w+/.-])[\w+/.-]{9,}[\w+/]={0,2}")
NOT_A_WORD = re.compile(r"[0-9]|[a-z][A-Z]")
NAMED_VALUE = re.compile(
    r"""(?ai)(?:pass(?:phrase|w(?:or)?d)?|pwd|secret|token|key|auth)["']? *[:=] *["']?([^\s"',;]{6,})"""
)
URL_PASSWORD = re.compile(r"://[^\s:/@]*:([^\s/@]{4,})@")

# Prefilter: any text with a rule match or candidate also matches this pattern, so other texts can be skipped.
ANY_SIGN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"

# Known non-secret formats: numbers, dates, IP addresses and versions; UUIDs; delimiter-separated words and numbers.
HARMLESS = re.compile(
    r"[\d+/._-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|/*(?:(?:[A-Za-z]+\d?|\d+)[/._-]+)+(?:[A-Za-z]+|\d+)"
)

LEFT_CONTEXT, RIGHT_CONTEXT = 24, 12


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A potential secret with its left and right context."""

    left: str
    value: str
    right: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Candidate":
        return cls(
            text[max(start - LEFT_CONTEXT, 0) : start],
            text[start:end],
            text[end : end + RIGHT_CONTEXT],
        )


def find_rule_matches(text: str) -> dict[Span, int]:
    """Map each rule span to the start offset of its full regex match, in :func:`find_rule_spans` order."""
    matches = (
        (Span(kind, *match.span(pattern.groups)), match.start())
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    )
    return dict(sorted(matches, key=lambda entry: entry[0].start))


def find_rule_spans(text: str) -> list[Span]:
    """Return the spans matched by ``RULES``, sorted by start, then rule order. Spans of the same kind never overlap."""
    return list(find_rule_matches(text))


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted, distinct (start, end) offsets of all candidate secrets."""
    spans = {
        match.span()
        for match in LONG_TOKEN.finditer(text)
        if NOT_A_WORD.search(match[0])
    }
    spans.update(
        match.span(1)
        for pattern in (NAMED_VALUE, URL_PASSWORD)
        for match in pattern.finditer(text)
    )
    return sorted(spans)


def filter_uncovered_spans(
    spans: list[tuple[int, int]], rule_spans: list[Span]
) -> list[tuple[int, int]]:
    """Return the spans not fully contained in any rule span. Both lists must be sorted by start offset."""
    uncovered = []
    max_end = 0
    pending = rule_spans[::-1]
    for start, end in spans:
        while pending and pending[-1].start <= start:
            max_end = max(max_end, pending.pop().end)
        if end > max_end:
            uncovered.append((start, end))
    return uncovered


# --- Character-level CNN ----------------------------------------------------------------------------------------------

# Vocabulary: the ASCII codes, one code for all non-ASCII characters, and a start token for each part of a candidate.
BEYOND_ASCII, OPENING = 128, 129
PARTS = len(Candidate._fields)
EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 40, 32
BATCH_ROWS, LEARNING_RATE = 48, 0.01
# Characters convolved per chunk, which bounds memory usage regardless of candidate length.
STRIDE = 2**15


@dataclass(frozen=True)
class SecretNetwork:
    """Character-level CNN: embedding, convolution with ReLU, max and mean pooling per part, and two dense layers."""

    weights: Weights

    @classmethod
    def train(
        cls, examples: Sequence[Candidate], labels: np.ndarray, steps: int, seed: int
    ) -> "SecretNetwork":
        """Train a network by minimising the logistic loss on seeded mini-batches."""
        rng = np.random.default_rng(seed)
        network = cls(_initialize_weights(rng))

        def compute_gradients() -> Weights:
            batch_idx = rng.integers(len(examples), size=BATCH_ROWS)
            return network.gradients(
                [examples[i] for i in batch_idx], labels[batch_idx]
            )

        optimize_with_adam(network.weights, compute_gradients, steps, LEARNING_RATE)
        return network

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Compute each candidate's logit independently of the rest of the batch. Higher means more likely a secret."""
        parts = _encode(candidates)
        maxima, sums = np.zeros((2, len(parts.sizes), FILTERS), np.float32)
        for start in range(0, len(parts.values), STRIDE):
            end = min(start + STRIDE, len(parts.values))
            activations = self._convolve(_build_context_windows(parts, start, end))[1]
            part_slice = slice(
                np.searchsorted(parts.bounds, start, "right") - 1,
                np.searchsorted(parts.bounds, end),
            )
            part_starts = np.maximum(parts.bounds[part_slice] - start, 0)
            maxima[part_slice] = np.maximum(
                maxima[part_slice], np.maximum.reduceat(activations, part_starts)
            )
            sums[part_slice] += np.add.reduceat(activations, part_starts)
        return self._decide(maxima, sums, parts.sizes)[2]

    def gradients(self, candidates: Sequence[Candidate], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean logistic loss over the batch."""
        weights, parts = self.weights, _encode(candidates)
        codes = _build_context_windows(parts, 0, len(parts.values))
        inputs, activations = self._convolve(codes)
        maxima, sums = (
            pool.reduceat(activations, parts.bounds[:-1])
            for pool in (np.maximum, np.add)
        )
        pooled, hidden, logits = self._decide(maxima, sums, parts.sizes)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_pooled = (d_hidden @ weights["dense"].T).reshape(len(maxima), -1)
        part_ids = parts.owners
        d_max = d_pooled[:, :FILTERS]
        d_sum = d_pooled[:, FILTERS:-1] / parts.sizes[:, None].astype(logits.dtype)
        d_conv = (
            d_max[part_ids] * (activations == maxima[part_ids]) + d_sum[part_ids]
        ) * (activations > 0)
        d_inputs = (d_conv @ weights["filters"].T).reshape(-1, EMBEDDING)
        return {
            "embedding": np.column_stack(
                [np.bincount(codes.ravel(), grad, OPENING + 1) for grad in d_inputs.T]
            ),
            "filters": inputs.T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "dense": pooled.T @ d_hidden,
            "dense_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
        }

    def _convolve(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.weights["embedding"].take(codes, axis=0).reshape(len(codes), -1)
        return inputs, np.maximum(
            inputs @ self.weights["filters"] + self.weights["filter_bias"], 0
        )

    def _decide(
        self, maxima: np.ndarray, sums: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sizes = sizes[:, None].astype(maxima.dtype)
        pooled = np.hstack([maxima, sums / sizes, np.tanh(sizes / 40)]).reshape(
            -1, len(self.weights["dense"])
        )
        hidden = np.maximum(
            pooled @ self.weights["dense"] + self.weights["dense_bias"], 0
        )
        return pooled, hidden, hidden @ self.weights["output"]


def _initialize_weights(rng: np.random.Generator) -> Weights:
    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    # Initialise characters of the same class with similar embeddings, so the network generalises from few examples.
    embedding = rng.normal(0, 0.3, (OPENING + 1, EMBEDDING))
    classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        string.whitespace,
    )
    for dim, chars in enumerate(classes):
        embedding[:, dim] = np.isin(np.arange(OPENING + 1), list(chars.encode()))
    weights = {
        "embedding": embedding,
        "filters": init_layer(WIDTH * EMBEDDING, FILTERS),
        "filter_bias": np.zeros(FILTERS),
        "dense": init_layer(PARTS * (2 * FILTERS + 1), HIDDEN),
        "dense_bias": np.zeros(HIDDEN),
        "output": init_layer(HIDDEN),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _encode(candidates: Sequence[Candidate]) -> Ragged:
    parts = list(chain.from_iterable(candidates))
    code_points = np.frombuffer(
        "".join(f" {part}" for part in parts).encode("utf-32-le"), np.uint32
    )
    encoded = Ragged.of_sizes(
        np.minimum(code_points, BEYOND_ASCII), [len(part) + 1 for part in parts]
    )
    encoded.values[encoded.bounds[:-1]] = OPENING
    return encoded


def _build_context_windows(parts: Ragged, start: int, end: int) -> np.ndarray:
    """Return the window of ``WIDTH`` codes ending at each position, left-padded with the part's start token."""
    positions = np.arange(start, end)
    part_starts = parts.bounds[np.searchsorted(parts.bounds, positions, "right") - 1]
    return parts.values[
        np.maximum(positions[:, None] + np.arange(1 - WIDTH, 1), part_starts[:, None])
    ].astype(np.intp)


# --- Fitting, scanning and redacting ----------------------------------------------------------------------------------

LEARNED = "model"
MARKER = "[REDACTED]"
SPANS = "spans array<struct<kind: string, start: long, end: long, probability: double, match_start: long>>"
# Values are hashed into this many folds, and one fold is held out for calibration.
CALIBRATION_FOLDS = 4
LOGIT_RANGE = 32.0


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and its decision threshold on the raw logit."""

    network: SecretNetwork
    slope: float
    intercept: float
    threshold: float

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, float, int]]]:
        """Return each text's detections as (kind, start, end, probability, match_start) tuples.

        Detections are sorted by start offset, with rule matches first on ties.
        """
        locations, candidates = [], []
        for row in np.flatnonzero(pc.match_substring_regex(texts, ANY_SIGN)):
            text = texts[row].as_py()
            match_starts = find_rule_matches(text)
            rule_spans = list(match_starts)
            spans = rule_spans + [
                Span(LEARNED, *span)
                for span in filter_uncovered_spans(
                    find_candidate_spans(text), rule_spans
                )
            ]
            for span in sorted(spans, key=lambda span: span.start):
                locations.append((row, span, match_starts.get(span, span.start)))
                candidates.append(Candidate.at(text, span.start, span.end))

        detections = [[] for _ in range(len(texts))]
        for (row, span, match_start), logit in zip(
            locations, self.network.logits(candidates).tolist()
        ):
            if span.kind != LEARNED or logit >= self.threshold:
                detections[row].append(
                    (*span, sigmoid(self.slope * logit + self.intercept), match_start)
                )
        return detections


def fit_secret_model(
    findings: Sequence[DataFrame],
    min_recall: float = 0.98,
    max_rows: int = 10_000,
    steps: int = 500,
    seed: int = 0,
) -> SecretModel:
    """Train and calibrate a model on DataFrames of ``left``, ``value`` and ``right`` text with an ``is_secret`` label.

    Training uses a seeded sample of at most ``max_rows`` distinct findings per dataset, so a large dataset cannot
    dominate a small one. A quarter of the values are held out, and all of their findings are used for calibration.
    The threshold minimises errors subject to reaching ``min_recall`` on every dataset, so easy positives in a large
    dataset cannot mask poor recall on a small one.
    Null text is treated as empty and unlabelled rows are ignored. Raises ``ValueError`` if either class is missing.
    """
    columns = [*Candidate._fields, "is_secret"]
    clean_cols = [
        *(sanitize_text(name).alias(name) for name in Candidate._fields),
        col("is_secret").cast("boolean"),
    ]
    datasets = [
        materialize(df.select(*clean_cols).dropna().distinct()) for df in findings
    ]
    held_out = pmod(xxhash64(lit(seed), "value"), lit(CALIBRATION_FOLDS)) == 0

    train_dfs = (
        seeded_sample(df.filter(~held_out), columns, max_rows, seed) for df in datasets
    )
    train_rows = [row for train_df in train_dfs for row in train_df.collect()]
    labels = np.array([row.is_secret for row in train_rows])
    if labels.all() or not labels.any():
        raise ValueError(
            "training needs findings that are secrets and findings that are not"
        )
    network = SecretNetwork.train(
        [Candidate(*row[:-1]) for row in train_rows], labels, steps, seed
    )

    def score_findings(
        value: pa.Array, left: pa.Array, right: pa.Array
    ) -> dict[str, np.ndarray]:
        return {
            "logit": network.logits(
                list(
                    map(
                        Candidate,
                        left.to_pylist(),
                        value.to_pylist(),
                        right.to_pylist(),
                    )
                )
            )
        }

    logit = apply_text_udf(
        score_findings, "logit float", "value", col("left"), col("right")
    )["logit"]
    histograms = [
        ScoreHistogram.of(
            df.filter(held_out), logit, col("is_secret"), -LOGIT_RANGE, LOGIT_RANGE
        )
        for df in datasets
    ]
    positives = sum(hist.positives for hist in histograms)
    negatives = sum(hist.negatives for hist in histograms)
    merged_hist = ScoreHistogram(histograms[0].edges, positives, negatives)
    return SecretModel(
        network,
        *merged_hist.platt_scaling(),
        merged_hist.best_threshold(min_recall, groups=histograms),
    )


def bootstrap_secret_model(
    docs: DataFrame, min_recall: float = 0.98, seed: int = 0
) -> SecretModel:
    """Fit a model without reviewed findings. Recall is measured only on rule-labelled and synthetic secrets."""
    return fit_secret_model(
        [extract_rule_findings(docs), generate_synthetic_findings(docs, seed=seed)],
        min_recall,
        seed=seed,
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``: ``kind``, ``start``, ``end`` and model ``probability``.

    Offsets are in code points and end-exclusive. Rule spans (``assign``, ``access``, ``hex``) are always reported and
    may overlap across kinds; the network adds spans of kind ``model``. A span covers only the secret value.
    ``match_start`` is the start of the full match: the key name for an assignment, and ``start`` otherwise.

    Null and empty texts have no spans, and texts and candidates are never truncated. Detection depends only on the
    text, so duplicate rows and rows with a null id each get a result. Empty input returns an empty DataFrame.
    """

    def find_secrets(texts: pa.Array) -> dict[str, list]:
        return {"spans": model.find(texts)}

    return docs.select(
        "doc_id", apply_text_udf(find_secrets, SPANS, "text")["spans"].alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = MARKER
) -> DataFrame:
    """Replace the spans detected by :func:`scan_secrets` with ``marker``, merging overlapping spans.

    ``n_chars``, if present, is updated to the redacted length. Rows with no secrets or null text are unchanged.
    """

    def redact(texts: pa.Array) -> dict[str, list]:
        detections = zip(texts, model.find(texts))
        return {
            "text": [
                _redact_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in detections
            ]
        }

    redacted_text = apply_text_udf(redact, "text string", "text")["text"]
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: coalesce(updates[name], name)
            for name in updates
            if name in docs.columns
        }
    )


def _redact_spans(
    text: str, spans: list[tuple[str, int, int, float, int]], marker: str
) -> str:
    segments, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            segments += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


# --- Weakly labelled and synthetic training data ----------------------------------------------------------------------

FINDINGS = "findings array<struct<left: string, value: string, right: string, is_secret: boolean>>"
EXCERPT_CHARS = 300
PLAIN_PROSE = "Please read the notes below before you start the service, and write to us when a step does not work."

ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented credential formats: prefix, alphabet, and minimum and maximum length of the random part.
CREDENTIAL_SHAPES = (
    ("", ALPHANUMERIC, 16, 48),
    ("", ALPHANUMERIC + "+/", 24, 64),
    ("", string.ascii_lowercase + string.digits, 20, 40),
    ("", "0123456789ABCDEF", 24, 64),
    ("", "0123456789abcdef", 24, 64),
    ("ASIA", string.ascii_uppercase + string.digits, 16, 16),
    ("AIza", ALPHANUMERIC + "_-", 35, 35),
    ("eyJ", ALPHANUMERIC + "_-.", 60, 120),
    ("ghp_", ALPHANUMERIC, 36, 36),
    ("sk_live_", ALPHANUMERIC, 24, 32),
    ("xoxb-", ALPHANUMERIC + "-", 30, 50),
)
# Context templates for synthetic values. Short passwords are detectable only when the context marks them as such.
NAMED_SETTINGS = (
    'pwd="{}"',
    "password: {}",
    "DB_PASS={}",
    "'auth': '{}',",
    "secret_key = {}",
    "sql://app:{}@host/db",
)
OPEN_SETTINGS = (
    "{}",
    "{}",
    "{}",
    '"{}"',
    "({})",
    "{},",
    "{}.",
    "{}!!",
    "| {} |",
    "{}***",
)
TOKEN_SETTINGS = (
    "Authorization: Bearer {}",
    "/v1/items?sig={}&page=2",
    "export CREDENTIAL={}",
    'TOKEN = "{}"',
)
HARMLESS_SETTINGS = ("id={}", '"name": "{}",', "version: {}", "see {}")
PLACEHOLDERS = (
    "[REDACTED]",
    "********",
    "xxxxxxxxxx",
    "<your-key>",
    "${SECRET}",
    "YOUR_KEY_HERE",
    "os.environ[",
)


def extract_rule_findings(docs: DataFrame) -> DataFrame:
    """Label the corpus's rule matches as positives and its candidates in known non-secret formats as negatives."""

    def label_by_rules(texts: pa.Array) -> dict[str, list]:
        prefiltered = pc.if_else(pc.match_substring_regex(texts, ANY_SIGN), texts, "")
        return {
            "findings": [
                list(_label_with_rules(text)) for text in prefiltered.to_pylist()
            ]
        }

    return docs.select(
        inline_outer(apply_text_udf(label_by_rules, FINDINGS, "text")["findings"])
    ).dropna()


def generate_synthetic_findings(
    docs: DataFrame, max_excerpts: int = 1000, num_values: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate findings by inserting about ``num_values`` synthetic values into a seeded sample of corpus excerpts."""
    start = 1 + pmod(
        text_key(), greatest(F.length("text") - EXCERPT_CHARS, lit(1))
    ).cast("int")
    excerpts_df = docs.select(
        sanitize_text(substring("text", start, lit(EXCERPT_CHARS))).alias("text")
    )
    fallback_df = docs.sparkSession.range(1).select(lit(PLAIN_PROSE).alias("text"))
    contexts_df = materialize(
        seeded_sample(excerpts_df, ["text"], max_excerpts, seed)
        .union(fallback_df)
        .distinct()
    )
    per_excerpt = num_values // contexts_df.count() + 1

    def generate_findings(texts: pa.Array) -> dict[str, list]:
        return {
            "findings": [
                list(
                    _generate_synthetic_examples(
                        text, per_excerpt, Random(f"{seed} {text}")
                    )
                )
                for text in texts.to_pylist()
            ]
        }

    return contexts_df.select(
        inline_outer(apply_text_udf(generate_findings, FINDINGS, "text")["findings"])
    ).dropna()


def _label_with_rules(text: str) -> Iterator[tuple[str, str, str, bool]]:
    rule_spans = find_rule_spans(text)
    for start, end in {(span.start, span.end) for span in rule_spans}:
        yield *Candidate.at(text, start, end), True
    for start, end in filter_uncovered_spans(find_candidate_spans(text), rule_spans):
        if HARMLESS.fullmatch(text, start, end):
            yield *Candidate.at(text, start, end), False


def _generate_synthetic_examples(
    excerpt: str, count: int, rng: Random
) -> Iterator[tuple[str, str, str, bool]]:
    tokens = excerpt.split(" ")
    words = [
        token.lower() for token in tokens if token.isalpha()
    ] + PLAIN_PROSE.lower().split()[:9]
    for _ in range(count):
        is_secret = rng.random() < 0.4
        template, value = (
            _generate_credential(rng, words)
            if is_secret
            else _generate_hard_negative(rng, words)
        )
        pos, (prefix, suffix) = rng.randint(0, len(tokens)), template.split("{}")
        before = " ".join([*tokens[:pos][-6:], prefix])
        after = " ".join([suffix, *tokens[pos : pos + 4]])
        text = before + value + after
        for start, end in find_candidate_spans(text):
            if len(before) <= start < len(before) + len(value):
                yield *Candidate.at(text, start, end), is_secret


def _generate_credential(rng: Random, words: list[str]) -> tuple[str, str]:
    if rng.random() < 0.25:
        word_password = (
            f"{rng.choice(words).title()}{rng.choice('!@#$_')}{rng.randrange(10, 9999)}"
        )
        random_password = "".join(
            rng.choices(ALPHANUMERIC + "!#$%&*", k=rng.randint(8, 18))
        )
        return rng.choice(NAMED_SETTINGS), rng.choice([word_password, random_password])
    prefix, alphabet, min_length, max_length = rng.choice(CREDENTIAL_SHAPES)
    token = prefix + "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )
    return rng.choice(NAMED_SETTINGS + OPEN_SETTINGS + TOKEN_SETTINGS), token


def _generate_hard_negative(rng: Random, words: list[str]) -> tuple[str, str]:
    def gen_digits(length: int) -> str:
        return "".join(rng.choices(string.digits, k=length))

    names = rng.choices(words, k=rng.randint(2, 4))
    if rng.random() < 0.15:
        return rng.choice(NAMED_SETTINGS), rng.choice(
            [*PLACEHOLDERS, "_".join(names), ".".join(names), *names]
        )
    values = (
        gen_digits(rng.randint(10, 19)),
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        f"20{gen_digits(2)}-{gen_digits(2)}-{gen_digits(2)}{rng.choice(['', f'T{gen_digits(2)}:{gen_digits(2)}'])}",
        f"+{gen_digits(1)}-{gen_digits(3)}-{gen_digits(3)}-{gen_digits(4)}",
        f"v{gen_digits(1)}.{gen_digits(2)}.{gen_digits(2)}-rc{gen_digits(1)}",
        f"{names[0].upper()}-{gen_digits(4)}-{gen_digits(5)}",
        f"{names[0]}.{gen_digits(2)}@{names[1]}{gen_digits(1)}.example.com",
        f"{'_'.join(names)}_{gen_digits(2)}.{rng.choice(['txt', 'mp4', 'tar.gz'])}",
        f"https://example.org/{gen_digits(4)}/{rng.choice('/-').join(names)}",
        names[0]
        + "".join(map(str.title, names[1:]))
        + rng.choice(["", "", gen_digits(2)]),
        "".join(names) + gen_digits(rng.randint(1, 4)),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    )
    value = rng.choice(values)
    return rng.choice(OPEN_SETTINGS + HARMLESS_SETTINGS), (
        value.upper() if rng.random() < 0.1 else value
    )

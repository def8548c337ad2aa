"""Language identification for documents that may mix several languages.

A document's byte n-grams are modelled as a mixture of per-language distributions, as in Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents" (TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, to_json

from storetally.llm.corpus import apply_text_udf, sanitize_text
from storetally.llm.text_blocks import Ragged, TextBlock, iter_blocks

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 16
# Weight of the cross-language mean in each language's distribution, so that no single n-gram can rule a language out.
SMOOTHING_MASS = 0.01
MAX_EM_STEPS, EM_TOLERANCE = 200, 1e-4

PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on all but the quarter marked ``held_out``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        to_json("languages").alias("languages"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """The probability of each n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", max_languages: int = 512
) -> LanguageModel:
    """Fit per-language n-gram distributions on all documents with a non-null language label.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_docs = docs.select(
        sanitize_text().alias("text"), col(lang_col).cast("string").alias("lang")
    ).dropna()
    languages = sorted(
        lang
        for (lang,) in labelled_docs.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for (texts,) in iter_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    totals[lang.as_py()] += np.bincount(
                        _hash_ngrams(texts).values, minlength=2**BUCKET_BITS
                    )
        for lang, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": buckets * len(languages) + languages.index(lang),
                    "count": total[buckets],
                }
            )

    cell_counts = (
        labelled_docs.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((2**BUCKET_BITS, len(languages)))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    has_ngrams = counts.any(axis=0)
    lang_probs = counts[:, has_ngrams] / counts[:, has_ngrams].sum(axis=0)
    mean_probs = (lang_probs.sum(axis=1, keepdims=True) + 2.0**-BUCKET_BITS) / (
        has_ngrams.sum() + 1
    )
    fitted_langs = tuple(
        lang for lang, has_text in zip(languages, has_ngrams) if has_text
    )
    return LanguageModel(
        fitted_langs,
        ((1 - SMOOTHING_MASS) * lang_probs + SMOOTHING_MASS * mean_probs).astype(
            np.float32
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``languages`` with their shares, dominant language (``lang_pred``) and ``score``.

    Languages are added greedily while each raises the document's log-likelihood by more than ``penalty`` times the
    logarithm of its n-gram count. This is the Bayesian information criterion (BIC), scaled up because n-grams overlap.
    The score is the dominant language's share times its probability relative to the unselected languages.

    Predictions depend only on the full, untruncated text, so duplicate rows and rows with a null id each get a result.
    If the text is null or has no letters, or the model has no languages, the result is ``und`` with a score of 0.
    Ties are broken by language sort order. Empty input returns no rows.
    """

    def infer_mixtures(texts: pa.Array) -> dict[str, list]:
        ngrams, counts = _hash_ngrams(texts).tally()
        letter_flags = pc.match_substring_regex(texts, r"\pL").to_pylist()
        mixtures, scores = [], []
        for (start, end), has_letter in zip(pairwise(ngrams.bounds), letter_flags):
            shares, score = {}, 0.0
            if has_letter and model.languages:
                likelihoods = model.probabilities.take(ngrams.values[start:end], axis=0)
                shares, score = _select_languages(
                    likelihoods, counts[start:end].astype(float), penalty
                )
            mixtures.append(
                [(model.languages[lang_id], share) for lang_id, share in shares.items()]
            )
            scores.append(score)
        dominant_langs = [
            mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures
        ]
        return {"lang_pred": dominant_langs, "score": scores, "languages": mixtures}

    return docs.select(
        "doc_id",
        apply_text_udf(infer_mixtures, PREDICTION_SCHEMA, "text").alias("found"),
    ).select("doc_id", "found.*")


def _hash_ngrams(texts: pa.Array) -> Ragged:
    """Hash each text's byte n-grams after lowercasing and collapsing each run of non-letter ASCII into one space."""
    block = TextBlock(pc.utf8_lower(texts))
    is_letter = (block.data >= 0x80) | (
        (block.data >= ord("a")) & (block.data <= ord("z"))
    )
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    byte_stream = np.where(is_letter, block.data, np.uint8(0x20))[keep_indices].astype(
        np.uint32
    )
    bounds = np.searchsorted(keep_indices, block.offsets)
    text_starts = bounds[:-1][np.diff(bounds) > 0]

    buckets = np.empty((len(byte_stream), len(NGRAM_ORDERS)), np.uint32)
    ngrams = byte_stream
    for order in range(1, max(NGRAM_ORDERS) + 1):
        if order in NGRAM_ORDERS:
            buckets[:, NGRAM_ORDERS.index(order)] = (
                ngrams * np.uint32(0x9E3779B1)
            ) >> np.uint32(32 - BUCKET_BITS)
        prefixes = np.roll(ngrams, 1)
        prefixes[text_starts] = 0x20
        ngrams = (prefixes << np.uint32(8)) | byte_stream
    return Ragged(buckets.ravel(), bounds * len(NGRAM_ORDERS))


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[dict[int, float], float]:
    """Greedily select one document's languages, returning their shares in descending order and the score."""
    total = counts.sum()
    min_gain = penalty * np.log(total)
    monolingual_logliks = counts @ np.log(likelihoods)
    selected = [int(monolingual_logliks.argmax())]
    shares = np.ones(1)
    loglik = monolingual_logliks.max()
    while True:
        # The log-likelihood is concave in the shares, so its gradient bounds the gain of any other mixture.
        gradient = (counts / (likelihoods[:, selected] @ shares)) @ likelihoods / total
        candidates = [
            int(lang_id)
            for lang_id in np.flatnonzero(total * np.log(gradient) > min_gain)
            if lang_id not in selected
        ]
        trials = [
            (*_estimate_shares(likelihoods[:, [*selected, lang_id]], counts), lang_id)
            for lang_id in candidates
        ]
        best = max(trials, key=lambda trial: trial[0], default=None)
        if best is None or best[0] - loglik <= min_gain:
            break
        loglik, shares, best_lang_id = best
        selected.append(best_lang_id)

    ranked_shares = dict(
        sorted(zip(selected, shares.tolist()), key=lambda entry: (-entry[1], entry[0]))
    )
    unselected_odds = np.exp(
        (np.delete(monolingual_logliks, selected) - loglik) / sum(NGRAM_ORDERS)
    ).sum()
    return ranked_shares, min(float(shares.max() / (1 + unselected_odds)), 1.0)


def _estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a mixture of the given languages by expectation-maximisation and return its log-likelihood and shares."""
    likelihoods = likelihoods.astype(float)
    weights = counts / counts.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_EM_STEPS):
        previous_shares = shares
        shares = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        if np.abs(shares - previous_shares).max() < EM_TOLERANCE:
            break
    return counts @ np.log(likelihoods @ shares), shares

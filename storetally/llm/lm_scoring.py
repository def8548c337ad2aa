"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

The target and background bigram models share a vocabulary and smoothing method, so their per-token losses are
comparable. Both use absolute discounting with a discount of one, interpolated with their unigram distribution:

    p(word | previous) = max(count(previous, word) - 1, 0) / count(previous) + backoff(previous) * p(word)

Singleton bigrams therefore need no entry. A model underestimates the loss on its own training data, so the corpus
is split into two folds (halves) by a hash of the text, and each text is scored by the models of the other fold.

The vocabulary is every word seen at least twice in the target. It grows with the corpus, so it stays distributed.
Texts are stored in blocks, each of which looks up its distinct words once. Counting and scoring then use word ids.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    rint,
    struct,
    when,
)

from storetally.llm.corpus import (
    materialize_step,
    passing_step,
    text_key,
    sanitize_text,
    join_labels,
)
from storetally.llm.shards import (
    sum_by_key,
    partition_by_key,
    lookup_sharded_keys,
    compute_num_shards,
    small_batches,
)
from storetally.llm.text_blocks import (
    Ragged,
    hash_lowercase_words,
    iter_blocks,
    run_start_mask,
)
from storetally.scaling import join_lookup, add_row_numbers
from storetally.storage import materialize

MODELS = ("target", "background")
# Reserved word ids: start or end of text, out-of-vocabulary word, and a wildcard for any word.
BOUNDARY, UNKNOWN, ANY = 0, 1, 2
NUM_RESERVED_IDS = 3
UNIFORM_SHARE = 0.05
# Fixed-point units per nat. Losses are summed as integers so that scores do not depend on summation order.
LOSS_SCALE = 2**20
BLOCK_BYTES = 2**22
LOOKUP_REQUEST_SCHEMA = "block long, shard long, key array<long>, place array<int>"


def document_cross_entropies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's loss under a model of documents labelled good, minus its loss under a full-corpus model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_training_documents(
        fit_contrast_model(join_labels(docs, labels, "quality"), in_target=col("label"))
    )


@dataclass(frozen=True)
class BigramKeyEncoder:
    """Encodes a bigram as one integer key, given ``size`` word ids and ``halves`` separately counted folds.

    In fold ``h``, word ``w`` has the id ``h * size + w``, and a bigram has the key ``previous * size + w``.
    """

    size: int
    halves: int

    def __post_init__(self):
        if self.size >= 2**31:
            raise OverflowError(
                f"two of {self.size} word numbers do not fit into 64 bits"
            )

    def of_pairs(self, block: pa.StructScalar, other_half: bool) -> Ragged:
        """Return one bigram key per token of each text, including the end-of-text token."""
        words = Ragged.of_sizes(_tokens(block), block["sizes"].values.to_numpy())
        word_ids = np.insert(words.values, words.bounds, BOUNDARY)
        folds = (block["parities"].values.to_numpy() + other_half) % self.halves
        previous = np.repeat(folds * self.size, words.sizes + 1) + word_ids[:-1]
        return Ragged.of_sizes(previous * self.size + word_ids[1:], words.sizes + 1)

    def of_words(self, bigram_keys: np.ndarray) -> np.ndarray:
        """Return the unigram key for each bigram: its first word followed by ``ANY``."""
        return bigram_keys // self.size * self.size + ANY


@dataclass(frozen=True)
class ContrastModel:
    """The target and background models, with their encoded training blocks in ``counted``.

    ``vocabulary`` maps word hashes to ids. ``losses`` has one row per key and one column per model. A text's loss is
    the sum over its unigrams and bigrams: each word adds its unigram and backoff losses, and each bigram seen at least
    twice adds a negative correction. Both tables grow with the corpus. Only the bounded set of hot keys in ``common``
    is sent to every task, so no remaining lookup key is frequent enough to cause skew.
    """

    vocabulary: DataFrame
    keys: BigramKeyEncoder
    losses: DataFrame
    common: pd.DataFrame
    counted: DataFrame


def fit_contrast_model(
    docs: DataFrame,
    in_target: Column,
    in_background: Column | None = None,
    min_share: float = 1e-6,
    cross_fit: bool = True,
) -> ContrastModel:
    """Fit bigram models on the documents matching ``in_target`` and ``in_background`` (by default, all documents).

    The vocabulary contains the words that occur at least twice in the target; all other words map to ``UNKNOWN``.
    ``min_share`` does not affect scores: unigrams and bigrams with at least that share of all counts are sent to every
    task. There are at most ``1 / min_share`` of each, which bounds the data collected to the driver. Null conditions
    are treated as false. Disable ``cross_fit`` when the documents to be scored are not in the training set.
    """
    in_background = lit(True) if in_background is None else in_background
    flags = (
        flag.eqNullSafe(True).alias(name)
        for flag, name in zip((in_target, in_background), MODELS)
    )
    with small_batches(docs.sparkSession), passing_step(
        _tokenize_blocks(docs, *flags)
    ) as blocks:
        # Each token adds at most one new unigram and one new bigram.
        num_shards = compute_num_shards(
            docs.sparkSession, 2 * (blocks.agg(F.sum("n_tokens")).first()[0] or 0)
        )
        vocabulary = materialize_step(_build_vocabulary(blocks, num_shards))
        encoder = BigramKeyEncoder(vocabulary.count() + NUM_RESERVED_IDS, 1 + cross_fit)
        encoded_blocks = _encode_blocks(blocks, vocabulary)
    with small_batches(docs.sparkSession), passing_step(
        _count_bigrams(encoded_blocks, encoder, num_shards)
    ) as counts:
        with passing_step(_compute_word_statistics(counts, encoder)) as word_stats:
            losses = materialize_step(_compute_losses(counts, word_stats, encoder))
        return ContrastModel(
            vocabulary,
            encoder,
            losses,
            _collect_frequent_losses(counts, losses, encoder, min_share),
            encoded_blocks,
        )


def score_contrast(docs: DataFrame, model: ContrastModel) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, mean loss in nats under each model, and their ``difference``.

    A lower ``target_loss - background_loss`` means the document is more similar to the target. End of text counts as
    a token, so null and empty texts have one token and a finite score. Long texts are not truncated. Rows are
    deduplicated by id (null-safe) and text, and identical texts get identical scores. A model with no training data
    is uniform. Other columns are ignored. Empty input returns no rows.
    """
    with small_batches(docs.sparkSession), passing_step(
        _tokenize_blocks(docs)
    ) as blocks:
        return materialize_step(
            _score_blocks(_encode_blocks(blocks, model.vocabulary), model)
        )


def score_training_documents(model: ContrastModel) -> DataFrame:
    """Score the model's training documents as in :func:`score_contrast`, without rereading their texts."""
    with small_batches(model.counted.sparkSession):
        return materialize_step(_score_blocks(model.counted, model))


# --- Tokenization and encoding ----------------------------------------------------------------------------------------


def _tokenize_blocks(docs: DataFrame, *flags: Column) -> DataFrame:
    """Return one row per ``block`` of whole texts, with ``tokens`` as indices into the distinct hashes in ``words``.

    For each entry in ``documents``, ``sizes`` holds its word count and ``parities`` determines its fold.
    """
    document = struct("doc_id", text_key().alias("text_key"), *flags).alias("document")
    texts = docs.select(sanitize_text().alias("text"), document)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in iter_blocks(
                *batch.columns, block_bytes=BLOCK_BYTES
            ):
                chunks = [
                    hash_lowercase_words(chunk) for (chunk,) in iter_blocks(block)
                ]
                words = Ragged.of_sizes(
                    *map(
                        np.concatenate,
                        zip(*((chunk.values, chunk.sizes) for chunk in chunks)),
                    )
                )
                odd_hash_counts = np.diff(
                    np.searchsorted(
                        np.flatnonzero(words.values & np.uint64(1)), words.bounds
                    )
                )
                indices, distinct_hashes = pd.factorize(words.values)
                list_cols = {
                    "documents": documents,
                    "sizes": words.sizes,
                    "parities": odd_hash_counts % 2,
                }
                yield pa.record_batch(
                    {
                        **{
                            name: pa.ListArray.from_arrays([0, len(block)], items)
                            for name, items in list_cols.items()
                        },
                        "n_tokens": [len(indices) + len(block)],
                        "words": [distinct_hashes.tobytes()],
                        "tokens": [indices.astype(np.int32).tobytes()],
                    }
                )

    fields = "sizes array<long>, parities array<long>, n_tokens long, words binary, tokens binary"
    blocks = texts.mapInArrow(
        tokenize_batches, f"documents array<{dict(texts.dtypes)['document']}>, {fields}"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.StructScalar], Mapping], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(block)) for block in batch.to_struct_array()
            )

    return blocks.mapInArrow(map_batches, schema)


def _tokens(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["tokens"].as_py(), np.int32)


def _get_word_hashes(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["words"].as_py(), np.int64)


def _build_lookup_requests(
    block: pa.StructScalar, num_shards: int, keys: np.ndarray, indices: np.ndarray
) -> dict[str, pa.Array]:
    partitioned = partition_by_key(num_shards, keys, place=indices)
    return {
        "block": pa.repeat(block["block"], len(partitioned["shard"])),
        **partitioned,
    }


def _build_vocabulary(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return the hash (``key``) and id (``number``) of every word that occurs at least twice in the target."""

    def count_words(block: pa.StructScalar) -> dict[str, pa.Array]:
        in_target = np.repeat(
            np.asarray(block["documents"].values.field("target")), block["sizes"].values
        )
        word_counts = np.bincount(_tokens(block)[in_target])
        return partition_by_key(
            num_shards,
            _get_word_hashes(block)[np.flatnonzero(word_counts)],
            seen=word_counts[word_counts > 0],
        )

    counts = sum_by_key(
        _map_blocks(blocks, count_words, "shard long, key array<long>, seen array<int>")
    )
    with passing_step(counts.where(col("seen") >= 2).select("key")) as vocabulary_keys:
        return add_row_numbers(vocabulary_keys, ["key"]).select(
            "key", (col("rank") + NUM_RESERVED_IDS - 1).alias("number")
        )


def _encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Materialize the blocks with ``tokens`` encoded as vocabulary ids and ``words`` dropped.

    The lookup results are materialized first, so the lookup's shuffle files are freed before the blocks are shuffled.
    """
    num_shards = compute_num_shards(blocks.sparkSession, vocabulary.count())

    def build_requests(block: pa.StructScalar) -> dict[str, pa.Array]:
        word_hashes = _get_word_hashes(block)
        return _build_lookup_requests(
            block, num_shards, word_hashes, np.arange(len(word_hashes))
        )

    def encode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_struct_array()):
                tokens, (indices, matched_ids) = (
                    _tokens(block),
                    block["answers"].values.flatten(),
                )
                word_ids = np.full(tokens.max(initial=0) + 1, UNKNOWN, np.int32)
                word_ids[indices.flatten().to_numpy()] = (
                    matched_ids.flatten().to_numpy()
                )
                passthrough_cols = batch[row_index : row_index + 1].drop_columns(
                    ["tokens", "answers"]
                )
                yield passthrough_cols.append_column(
                    "tokens", pa.array([word_ids[tokens].tobytes()])
                )

    matches = lookup_sharded_keys(
        _map_blocks(
            blocks.select("block", "words"), build_requests, LOOKUP_REQUEST_SCHEMA
        ),
        vocabulary,
        num_shards,
    )
    token_blocks = blocks.select("block", "documents", "sizes", "parities", "tokens")
    with passing_step(matches) as stored_matches:
        # The collected list is bounded by the number of words in the block.
        block_matches = stored_matches.groupBy("block").agg(
            collect_list(struct("place", "number")).alias("answers")
        )
        joined = token_blocks.join(
            block_matches.hint("merge"), "block", "left"
        ).withColumn("answers", coalesce("answers", array()))
        return materialize_step(joined.mapInArrow(encode_tokens, token_blocks.schema))


# --- N-gram counts and losses -----------------------------------------------------------------------------------------


def _count_bigrams(
    blocks: DataFrame, encoder: BigramKeyEncoder, num_shards: int
) -> DataFrame:
    """Return per-model counts of unigrams (a word followed by ``ANY``) and bigrams seen at least twice in either model."""

    def count_ngrams(block: pa.StructScalar) -> dict[str, pa.Array]:
        bigrams = encoder.of_pairs(block, other_half=False)
        documents = block["documents"].values
        order = np.argsort(bigrams.values)
        ngram_keys = np.concatenate(
            [bigrams.values[order], encoder.of_words(bigrams.values[order])]
        )
        run_starts = np.flatnonzero(run_start_mask(ngram_keys))
        flags = {
            name: np.repeat(np.asarray(documents.field(name)), bigrams.sizes)[order]
            for name in MODELS
        }
        counts = {
            name: np.add.reduceat(np.tile(flag, 2), run_starts, dtype=np.int32)
            for name, flag in flags.items()
        }
        return partition_by_key(num_shards, ngram_keys[run_starts], **counts)

    partial_counts = _map_blocks(
        blocks,
        count_ngrams,
        "shard long, key array<long>, target array<int>, background array<int>",
    )
    return sum_by_key(partial_counts).where(
        (greatest(*MODELS) > 1) | _is_unigram(encoder)
    )


def _is_unigram(encoder: BigramKeyEncoder) -> Column:
    return col("key") % encoder.size == ANY


def _integer_divide(col_name: str, divisor: int) -> Column:
    return call_function("div", col_name, lit(divisor))


def _compute_word_statistics(counts: DataFrame, encoder: BigramKeyEncoder) -> DataFrame:
    """Compute each word id's frequency (``seen``) and per-model distinct successor count, unigram probability and loss."""
    is_unigram = _is_unigram(encoder)
    contexts = counts.groupBy(_integer_divide("key", encoder.size).alias("number")).agg(
        *(F.sum(when(is_unigram, col(name))).alias(f"{name}_total") for name in MODELS),
        *(
            F.sum(when(~is_unigram & (col(name) > 1), col(name) - 1)).alias(
                f"{name}_kept"
            )
            for name in MODELS
        ),
    )
    unigrams_by_fold = counts.where(is_unigram).groupBy(
        _integer_divide("key", encoder.size**2).alias("half")
    )
    fold_totals = unigrams_by_fold.agg(
        *(F.sum(name).alias(f"{name}_tokens") for name in MODELS)
    )

    # Every word needs a row in every fold, including folds in which it never occurs.
    words = (
        counts.sparkSession.range(encoder.halves * encoder.size)
        .toDF("number")
        .join(contexts, "number", "left")
        .withColumn("half", _integer_divide("number", encoder.size))
        .join(broadcast(fold_totals), "half", "left")
        .fillna(0)
    )

    # The models predict every word id except ANY.
    num_outcomes, stat_cols = encoder.size - 1, []
    for name in MODELS:
        # Each text has one start and one end boundary, so a word is a context exactly as often as it is predicted.
        word_count = col(f"{name}_total")
        total_tokens = col(f"{name}_tokens")
        num_successors = word_count - col(f"{name}_kept")
        # Use the same uniform weight in both models. Additive smoothing would smooth the smaller model more.
        uniform_weight = when(total_tokens > 0, UNIFORM_SHARE).otherwise(1)
        unigram_prob = (1 - uniform_weight) * word_count / greatest(
            total_tokens, lit(1)
        ) + uniform_weight / num_outcomes
        backoff = when(word_count > 0, num_successors / word_count).otherwise(1)
        stat_cols += [
            num_successors.alias(f"{name}_followers"),
            unigram_prob.alias(f"{name}_chance"),
            (_quantize_loss(-log(unigram_prob)) + _quantize_loss(-log(backoff))).alias(
                name
            ),
        ]
    return words.select(
        "number",
        (col("target_total") + col("background_total")).alias("seen"),
        *stat_cols,
    )


def _compute_losses(
    counts: DataFrame, word_stats: DataFrame, encoder: BigramKeyEncoder
) -> DataFrame:
    previous = _integer_divide("key", encoder.size)
    word = previous - previous % encoder.size + col("key") % encoder.size
    bigrams = counts.where(~_is_unigram(encoder)).withColumns(
        {"previous": previous, "word": word}
    )
    for join_key, statistic in (("previous", "followers"), ("word", "chance")):
        lookup = word_stats.select(
            col("number").alias(join_key),
            "seen",
            *(f"{name}_{statistic}" for name in MODELS),
        )
        bigrams = join_lookup(
            bigrams, lookup.where(col("seen") > 1), [join_key], "key", frequency="seen"
        ).drop("seen")

    def compute_correction(name: str) -> Column:
        backoff_mass = greatest(f"{name}_followers", lit(1)) * col(f"{name}_chance")
        return (
            -_quantize_loss(log1p(greatest(col(name) - 1, lit(0)) / backoff_mass))
        ).alias(name)

    unigram_losses = word_stats.select(
        (col("number") * encoder.size + ANY).alias("key"), *MODELS
    )
    return bigrams.select("key", *map(compute_correction, MODELS)).unionByName(
        unigram_losses
    )


def _collect_frequent_losses(
    counts: DataFrame, losses: DataFrame, encoder: BigramKeyEncoder, min_share: float
) -> pd.DataFrame:
    """Collect hot-key losses for both folds (0 if missing), as keys frequent in one are often looked up in the other."""
    frequency = col("target") + col("background")
    fold_stride = encoder.size**2
    total_count = (
        counts.where(_is_unigram(encoder)).agg(F.sum(frequency)).first()[0] or 0
    )
    fold_keys = explode(
        array(
            *(
                col("key") % fold_stride + fold * fold_stride
                for fold in range(encoder.halves)
            )
        )
    )
    hot_keys = materialize(
        counts.where(frequency >= max(min_share * total_count, 1)).select(
            fold_keys.alias("key")
        )
    )
    hot_key_losses = (
        losses.join(broadcast(hot_keys), "key", "left_semi")
        .toArrow()
        .to_pandas()
        .set_index("key")
    )
    return hot_key_losses.reindex(np.unique(hot_keys.toArrow()["key"]), fill_value=0)


def _quantize_loss(nats: Column) -> Column:
    return rint(nats * LOSS_SCALE).cast("int")


# --- Scoring ----------------------------------------------------------------------------------------------------------


def _score_blocks(blocks: DataFrame, model: ContrastModel) -> DataFrame:
    encoder = model.keys
    hot_key_losses = model.common
    num_shards = compute_num_shards(blocks.sparkSession, model.losses.count())

    def get_ngram_keys(block: pa.StructScalar) -> Ragged:
        bigrams = encoder.of_pairs(block, other_half=True)
        return Ragged(
            np.column_stack([bigrams.values, encoder.of_words(bigrams.values)]).ravel(),
            2 * bigrams.bounds,
        )

    def sum_hot_key_losses(block: pa.StructScalar) -> dict[str, pa.Array | np.ndarray]:
        keys = get_ngram_keys(block)
        documents = block["documents"].values
        indices = hot_key_losses.index.get_indexer(keys.values)
        return {
            "block": pa.repeat(block["block"], len(documents)),
            "place": np.arange(len(documents), dtype=np.int32),
            **{name: documents.field(name) for name in ("doc_id", "text_key")},
            "n_tokens": keys.sizes // 2,
            **{
                name: np.add.reduceat(
                    np.append(hot_key_losses[name], 0)[indices], keys.bounds[:-1]
                )
                for name in MODELS
            },
        }

    def build_requests(block: pa.StructScalar) -> dict[str, pa.Array]:
        keys = get_ngram_keys(block)
        is_rare = hot_key_losses.index.get_indexer(keys.values) < 0
        return _build_lookup_requests(
            block, num_shards, keys.values[is_rare], keys.owners[is_rare]
        )

    id_type = (
        blocks.schema["documents"]
        .dataType.elementType["doc_id"]
        .dataType.simpleString()
    )
    schema = f"block long, place int, doc_id {id_type}, text_key long, n_tokens long, target long, background long"
    matches = lookup_sharded_keys(
        _map_blocks(blocks, build_requests, LOOKUP_REQUEST_SCHEMA),
        model.losses,
        num_shards,
    )
    matches_by_doc = matches.select(
        "block", inline(arrays_zip("place", *MODELS))
    ).groupBy("block", "place")
    rare_losses = matches_by_doc.agg(
        *(F.sum(name).alias(f"rare_{name}") for name in MODELS)
    )
    partial_losses = _map_blocks(blocks, sum_hot_key_losses, schema).join(
        rare_losses.hint("merge"), ["block", "place"], "left"
    )

    def compute_mean_loss(name: str) -> Column:
        return (
            (col(name) + coalesce(f"rare_{name}", lit(0)))
            / col("n_tokens")
            / LOSS_SCALE
        ).alias(f"{name}_loss")

    scores = (
        partial_losses.select(
            "doc_id", "text_key", "n_tokens", *map(compute_mean_loss, MODELS)
        )
        .distinct()
        .drop("text_key")
    )
    return scores.withColumn("difference", col("target_loss") - col("background_loss"))

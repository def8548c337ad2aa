"""BPE encoding and decoding using a lookup table of distinct words.

Words repeat heavily in a corpus, and BPE never merges across word boundaries. Spark therefore splits the texts into
words, tokenizes each distinct word once, and joins the token ids back to the word positions. Decoding joins token ids
to their pieces. The results match running the ``tokenizers`` library on whole texts.

Words are a highly skewed join key. Frequent words are therefore broadcast, up to a size limit in bytes, and only
occurrences of rare words are shuffled to join with the lookup table and then with their documents.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from storetally.columns import null_to_empty_array
from storetally.llm.corpus import (
    find_count_threshold,
    materialize_step,
    passing_step,
    text_key,
    sanitize_text,
)
from storetally.llm.text_blocks import Ragged, iter_blocks, rebatch_by_group
from storetally.llm.tokenizer_files import (
    encode_each,
    entry_bytes,
    is_plain_byte_level,
    load_tokenizer,
    read_tokenizer_file,
)
from storetally.storage import materialize

FREQUENT_BYTES = 48 * 2**20
# Per-row overhead in the broadcast table, excluding the word and its token ids.
ROW_BYTES = 64
DOCUMENT_KEYS = ["doc_id", "text_key"]
LENGTH_BYTES = 4
# Converting a row to Arrow costs far more than a broadcast join, so pack several positions into each row.
POSITIONS_PER_ROW = 12

# Used to check that a tokenizer produces the same ids for a whole text as for its individual words.
PROBE_TEXT = "It's  a\ttest,\n\n 12 of  us: été ... 가 \n"

# Aggregates row values into one value per document, given the document boundary offsets.
Combine = Callable[[pa.Array, np.ndarray], pa.Array]


def encoded_documents(
    spark: SparkSession, sf_dir: str, tokenizer_file: str = "word_bpe_49k.json"
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(docs, BpeTokenizer.read(tokenizer_file)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


@dataclass(frozen=True)
class BpeTokenizer:
    """A tokenizer ``definition`` with its whitespace handling, id-to-piece mapping and piece separator."""

    definition: bytes
    drops_space: bool
    pieces: dict[int, bytes]
    separator: bytes

    @classmethod
    def read(cls, path: str) -> "BpeTokenizer":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` if its tokens can span word boundaries."""
        definition = read_tokenizer_file(path)
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)

        text_ids, *ids_per_word = encode_each(
            tokenizer, [PROBE_TEXT, *PROBE_TEXT.split()]
        )
        drops_space = text_ids == sum(ids_per_word, [])
        added_tokens = config["added_tokens"]
        consumes_space = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        if consumes_space or not (drops_space or is_plain_byte_level(config)):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )

        decoder = (config["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"{path} has a {decoder} decoder; only a byte-level one, or none, works piece by piece"
            )
        to_bytes, separator = (entry_bytes, b"") if decoder else (str.encode, b" ")
        pieces = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        return cls(definition, drops_space, pieces, separator)

    def words(self, text: Column) -> Column:
        """Split a text into words, in order. Significant whitespace is kept as a prefix of the next word."""
        if self.drops_space:
            return split(replace(text, lit("\n"), lit(" ")), " ")
        return split(text, r"(?U)(?<=\S)(?=[ \n])")


def word_table(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n`` and token ``ids``."""
    definition = tokenizer.definition

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(definition)
        for batch in batches:
            ids = encode_each(encoder, batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    words = docs.select(explode(tokenizer.words(sanitize_text())).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("n"))
    return counts.mapInArrow(encode_words, "word string, n long, ids array<int>")


def piece_table(spark: SparkSession, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each vocabulary ``id`` with its ``piece`` as bytes."""
    ids = pa.array(tokenizer.pieces.keys(), pa.int32())
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": list(tokenizer.pieces.values())})
    )


def vocabulary_usage(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return :func:`piece_table` with each token's corpus count ``n``; 0 marks a token never trained on.

    Counts are computed from the distinct words, with no join back to positions. Null and empty texts contribute
    nothing, long texts are counted in full, duplicate rows are each counted, and other columns are not read. For empty
    input, every ``n`` is 0.
    """
    tokens = word_table(docs, tokenizer).select(explode("ids").alias("id"), "n")
    counts = tokens.groupBy("id").agg(F.sum("n").alias("n"))
    return (
        piece_table(docs.sparkSession, tokenizer).join(counts, "id", "left").fillna(0)
    )


def encode_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, max_broadcast_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without truncating or adding special tokens.

    A special token's string in a text is encoded as that token. Null and empty texts produce no ids. Duplicate rows and
    rows with a null or duplicate id each get their own result, other columns are not read, and empty input returns no
    rows. ``max_broadcast_bytes`` limits the size of the broadcast word table and does not affect the result.
    """
    return _reassemble_chunks(
        _with_ids(docs, tokenizer, max_broadcast_bytes), ids=_flatten
    )


def decode_documents(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens. Other columns pass through.

    Null and unknown ids are skipped, so null and empty arrays decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    An existing ``text`` column is overwritten. Duplicate rows are preserved, and empty input returns no rows.
    """
    return _decode_tokens(_explode_chunks(encoded.drop("text"), "ids"), tokenizer)


def round_trip(
    docs: DataFrame, tokenizer: BpeTokenizer, max_broadcast_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return the output of :func:`encode_documents` with the ``text`` that :func:`decode_documents` would produce.

    The word join feeds directly into the piece join, so each document is reassembled only once.
    """
    words = _with_ids(docs, tokenizer, max_broadcast_bytes).withColumn(
        "items", _chunk_array("ids")
    )
    tokens = words.select(
        "document", "position", "ids", posexplode_outer("items").alias("part", "items")
    )
    first_part_cols = {
        name: _array_or_empty(col("part") == 0, col(name))
        for name in ("document", "ids")
    }
    return _decode_tokens(tokens.withColumns(first_part_cols), tokenizer, ids=_flatten)


def _with_ids(
    docs: DataFrame, tokenizer: BpeTokenizer, max_broadcast_bytes: int
) -> DataFrame:
    """Split documents into word chunks with :func:`_explode_chunks` and look up each chunk's token ``ids``."""
    texts = docs.select(
        "doc_id", text_key().alias("text_key"), sanitize_text().alias("text")
    )
    occurrences = texts.select(
        *DOCUMENT_KEYS,
        posexplode(tokenizer.words(col("text"))).alias("position", "word"),
    )
    sorted_ids = sort_array(collect_set(struct("position", "ids")))

    with passing_step(word_table(docs, tokenizer)) as word_lookup:
        row_bytes = octet_length("word") + 4 * size("ids") + ROW_BYTES
        is_frequent = col("n") >= find_count_threshold(
            word_lookup, "n", row_bytes, max_broadcast_bytes
        )
        frequent_words = broadcast(
            materialize(word_lookup.filter(is_frequent).select("word", "ids"))
        )
        rare_words = occurrences.join(frequent_words, "word", "left_anti")
        with passing_step(
            rare_words.join(word_lookup.filter(~is_frequent), "word").drop("word", "n")
        ) as encoded:
            rare_ids = encoded.groupBy(*DOCUMENT_KEYS).agg(
                sorted_ids["position"].alias("at"), sorted_ids["ids"].alias("ids")
            )
            rare_ids = materialize_step(rare_ids)

    # Join each text to its rare-word ids, compressing it first to reduce the shuffle size.
    compressed = texts.withColumn("text", _compress_text("text"))
    joined = compressed.join(
        rare_ids,
        [compressed[key].eqNullSafe(rare_ids[key]) for key in DOCUMENT_KEYS],
        "left",
    )
    joined = _unpack_documents(
        joined.select(
            "text",
            compressed["doc_id"],
            *(null_to_empty_array(name).alias(name) for name in ("ids", "at")),
        )
    )
    entries = arrays_zip(tokenizer.words(col("text")).alias("word"), "ids")
    words = _explode_chunks(
        joined.select("doc_id", entries.alias("entries")), "entries"
    )
    words, frequent_ids = _broadcast_lookup(
        words, [entry["word"] for entry in _item_columns()], frequent_words
    )
    ids = concat(
        *(
            coalesce(ids, entry["ids"], array())
            for ids, entry in zip(frequent_ids, _item_columns())
        )
    )
    return words.select("document", "position", ids.alias("ids"))


def _decode_tokens(
    tokens: DataFrame, tokenizer: BpeTokenizer, **combiners: Combine
) -> DataFrame:
    """Decode :func:`_explode_chunks` id chunks into a ``text`` per document. ``combiners`` aggregate extra columns."""
    # One row per vocabulary entry, so it is safe to broadcast.
    piece_lookup = broadcast(materialize(piece_table(tokens.sparkSession, tokenizer)))
    tokens, piece_cols = _broadcast_lookup(tokens, _item_columns(), piece_lookup)
    separator = tokenizer.separator
    text = concat_ws(
        separator.decode(), *(piece.cast("string") for piece in piece_cols)
    ).cast("binary")

    def concat_texts(texts: pa.Array, bounds: np.ndarray) -> pa.Array:
        nonempty_indices = np.flatnonzero(pc.binary_length(texts))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(nonempty_indices, bounds), texts.take(nonempty_indices)
            ),
            separator,
        )

    decoded = _reassemble_chunks(
        tokens.withColumn("text", text), **combiners, text=concat_texts
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


# --- Chunking documents and reassembling them without a shuffle -------------------------------------------------------


def _explode_chunks(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode an array into one or more rows of null-padded ``items``. Only the first row carries the other columns."""
    other_cols = [f"`{column}`" for column in rows.drop(array_col).columns] or [
        lit(True).alias("_nothing")
    ]
    chunked = rows.select(
        struct(*other_cols).alias("document"), _chunk_array(array_col).alias("items")
    )
    exploded = chunked.select(
        "document", posexplode_outer("items").alias("position", "items")
    )
    return exploded.withColumn(
        "document", _array_or_empty(col("position") == 0, array("document"))
    )


def _chunk_array(array_col: str) -> Column:
    def get_chunk(start: Column) -> Column:
        return array(
            *(get(array_col, start + offset) for offset in range(POSITIONS_PER_ROW))
        )

    starts = sequence(
        lit(0), greatest(size(array_col) - 1, lit(0)), lit(POSITIONS_PER_ROW)
    )
    return transform(starts, get_chunk)


def _array_or_empty(condition: Column, items: Column) -> Column:
    """Return ``items`` if ``condition`` holds, else an empty array: much faster to convert to Arrow than many nulls."""
    return when(condition, items).otherwise(array())


def _item_columns() -> list[Column]:
    return [col("items")[offset] for offset in range(POSITIONS_PER_ROW)]


def _broadcast_lookup(
    rows: DataFrame, join_keys: list[Column], lookup: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Left join each key to a broadcast key-value table. Return the rows and value columns (null if unmatched)."""
    for i, key in enumerate(join_keys):
        rows = rows.join(
            lookup.toDF(f"key_{i}", f"value_{i}"), key == col(f"key_{i}"), "left"
        )
    return rows, [col(f"value_{i}") for i in range(len(join_keys))]


def _reassemble_chunks(rows: DataFrame, **combiners: Combine) -> DataFrame:
    """Reverse :func:`_explode_chunks`. Relies on broadcast joins keeping a document's rows contiguous and ordered."""

    def combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _document_start_indices):
            doc_starts, positions = (
                _document_start_indices(batch),
                batch["position"].to_numpy(),
            )
            position_deltas = np.delete(np.diff(positions, prepend=-2), doc_starts)
            if not np.isin(position_deltas, (0, 1)).all():
                raise RuntimeError(
                    "the positions of a document did not arrive in order"
                )
            combined = (
                combine(batch[name], np.append(doc_starts, len(batch)))
                for name, combine in combiners.items()
            )
            yield pa.record_batch(
                [batch["document"].take(doc_starts), *combined],
                ["document", *combiners],
            )

    schema = rows.select("document", *combiners).schema.toNullable()
    reassembled = rows.select("document", "position", *combiners).mapInArrow(
        combine_chunks, schema
    )
    return (
        reassembled.withColumn("document", col("document")[0])
        .select("document.*", *combiners)
        .drop("_nothing")
    )


def _document_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["document"].value_lengths())


def _flatten(ids: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)


# --- Text compression for the rare-word shuffle join ------------------------------------------------------------------


def _compress_text(text_col: str) -> Column:
    """Compress a text to its length plus a Zstandard frame, far smaller than with shuffle compression alone."""

    def compress(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        buffers = (value.as_buffer() for value in texts)
        frames = (
            len(raw).to_bytes(LENGTH_BYTES) + codec.compress(raw, asbytes=True)
            for raw in buffers
        )
        return pa.array(frames, pa.binary())

    return arrow_udf(compress, "binary")(col(text_col).cast("binary"))


def _unpack_documents(compressed_docs: DataFrame) -> DataFrame:
    """Decompress :func:`_compress_text` output and scatter ``ids`` to the positions in ``at``, keeping ``doc_id``.

    Both outputs are many times larger than their inputs, so each task processes a block of rows at a time, not a batch.
    """
    schema = compressed_docs.select(
        col("text").cast("string"), "doc_id", "ids"
    ).schema.toNullable()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for frames, doc_ids, ids, positions in iter_blocks(*batch.columns):
                codec_args = (
                    (raw[LENGTH_BYTES:], int.from_bytes(raw[:LENGTH_BYTES]))
                    for raw in frames.to_pylist()
                )
                texts = pa.array(
                    (codec.decompress(*args, asbytes=True) for args in codec_args),
                    pa.string(),
                )
                yield pa.record_batch(
                    [texts, doc_ids, _scatter_items(ids, positions)], schema.names
                )

    return compressed_docs.mapInArrow(unpack, schema)


def _scatter_items(items: pa.ListArray, positions: pa.ListArray) -> pa.ListArray:
    """Build lists with each item at its position and nulls in the gaps. Positions must be ascending."""
    targets = Ragged.of_sizes(
        positions.flatten().to_numpy(), positions.value_lengths().to_numpy()
    )
    lengths = np.append(0, targets.values + 1)[targets.bounds[1:]] * (targets.sizes > 0)
    source_indices = Ragged.of_sizes(np.full(lengths.sum(), -1, np.int32), lengths)
    source_indices.values[source_indices.bounds[targets.owners] + targets.values] = (
        np.arange(len(targets.values))
    )
    scattered = items.flatten().take(
        pa.array(source_indices.values, mask=source_indices.values < 0)
    )
    return pa.ListArray.from_arrays(source_indices.bounds, scattered)

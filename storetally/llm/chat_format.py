"""Convert prompt, instruction and message records in any known layout to training text with a loss mask.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Records with the same
fingerprint share a layout, which declares the required paths and how to extract turns. The canonical turns are then
rendered with a chat template whose output can be parsed back losslessly.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, groupby, pairwise, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetally.llm.corpus import apply_text_udf


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse the output and compute its digests."""
    records = conversations.select(
        "conv_id", "turn", as_record("role", "text").alias("record")
    )
    return read_back(format_conversations(canonical_turns(map_records(records))))


# --- Normalizing records to canonical turns ---------------------------------------------------------------------------

RECORD_FIELDS = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
# Separator used when a turn's text is concatenated from several fields.
PIECE_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class TurnMapping:
    """A rule that extracts one turn per value at the ``each`` path, or a single turn from the whole record.

    ``text`` lists the paths of the turn's text, relative to that value. The role is read from ``role_at`` if set, and
    is ``role`` otherwise. An ``optional`` turn is skipped when its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A schema mapping for records with all the paths in ``needs``. ``roles`` maps source roles to canonical ones."""

    name: str
    needs: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def convert(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the record's (role, text) turns in order. A missing role or text becomes an empty string."""
        for rule in self.turns:
            for value in _values_at(record, rule.each):
                role = _text_at(value, [rule.role_at]) if rule.role_at else rule.role
                text = _text_at(value, rule.text)
                if text or not rule.optional:
                    yield self.roles.get(role, role), text


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (prompt_paths[0], response_path),
        (
            SYSTEM,
            TurnMapping(prompt_paths, "user"),
            TurnMapping((response_path,), "assistant"),
        ),
    )


SYSTEM = TurnMapping(("system",), "system", optional=True)
# Common layouts in priority order; the first match for a fingerprint is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            SYSTEM,
            TurnMapping(
                ("content", "content[].text"), role_at="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (SYSTEM, TurnMapping(("value",), role_at="from", each="conversations[]")),
        {"human": "user", "gpt": "assistant"},
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
    Layout("turn_text", ("role", "text"), (TurnMapping(("text",), role_at="role"),)),
    Layout(
        "turn_content",
        ("role", "content"),
        (TurnMapping(("content", "content[].text"), role_at="role"),),
    ),
)


def as_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON record. Null fields are included so that they do not change the fingerprint."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def map_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Parse each JSON ``record`` into its ``fingerprint``, ``layout`` name and ``turns``.

    Rows need a ``conv_id`` and, if a conversation spans several records, an integer ``turn`` to order them; both pass
    through. ``pinned`` overrides layout detection for specific fingerprints. Null, malformed and unmatched records are
    kept with a null layout and no turns; count them by fingerprint to find schemas that lack a mapping.
    """
    pinned = dict(pinned or {})

    def convert_records(texts: pa.Array) -> dict[str, list]:
        layout_cache, rows = dict(pinned), []
        for record, paths in map(_parse_record, texts.to_pylist()):
            fingerprint = hashlib.sha256(
                "\n".join(sorted(paths)).encode(errors="replace")
            ).hexdigest()[:16]
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (layout for layout in layouts if paths.issuperset(layout.needs)),
                    None,
                )
            layout = layout_cache[fingerprint]
            rows.append(
                (fingerprint, layout.name, list(layout.convert(record)))
                if layout
                else (fingerprint, None, [])
            )
        return dict(zip(("fingerprint", "layout", "turns"), zip(*rows)))

    turn = col("turn") if "turn" in records.columns else lit(0)
    mapped = apply_text_udf(convert_records, RECORD_FIELDS, "record").alias("mapped")
    return records.select("conv_id", turn.cast("long").alias("turn"), mapped).select(
        "conv_id", "turn", "mapped.*"
    )


def canonical_turns(mapped: DataFrame) -> DataFrame:
    """Explode :func:`map_records` turns into ``conv_id``, ``turn``, ``place`` (index in record), ``role``, ``text``."""
    turns = mapped.select(
        "conv_id", "turn", posexplode_outer("turns").alias("place", "said")
    )
    return turns.where(isnotnull("place")).select("conv_id", "turn", "place", "said.*")


def _parse_record(text: str) -> tuple[object, set[str]]:
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
        return record, set(_field_paths(record, ""))
    except (ValueError, RecursionError):
        return None, set()


def _field_paths(value: object, prefix: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            yield from _field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, f"{prefix}[]")


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
    return values


def _text_at(record: object, paths: Sequence[str]) -> str:
    pieces = (
        value
        for path in paths
        for value in _values_at(record, path)
        if value and isinstance(value, str)
    )
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return PIECE_SEPARATOR.join(pieces).encode(errors="replace").decode()


# --- Rendering and parsing turns --------------------------------------------------------------------------------------

PART_FIELDS = "block long, part long, whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
OUTPUT_BATCH_ROWS = 256


@dataclass(frozen=True)
class Template:
    r"""A chat template that renders each turn as ``opening``, role, ``divider``, text and ``closing``.

    In roles and texts, the three markers are escaped as ``\0``, ``\1`` and ``\2``, and backslashes are doubled. Text
    can therefore never be mistaken for a turn and can always be restored. Loss spans cover ``trained_roles`` texts.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self.markers
        if len(set(markers)) < len(markers) or any(
            not m or "\\" in m or m[0].isdigit() for m in markers
        ):
            raise ValueError(
                "markers must differ, hold no backslash, and start with something other than a digit"
            )
        for left, right in product(markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for index, marker in enumerate(self.markers):
            text = text.replace(marker, f"\\{index}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(
            r"\\([\\012])",
            lambda match: "\\" if match[1] == "\\" else self.markers[int(match[1])],
            text,
        )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns. Return the text and its loss spans as end-exclusive code point offsets."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.divider
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.opening).split(self.divider)
            for turn in text.split(self.closing)[:-1]
        )
        return [
            (self.unescape(role), self.unescape(content)) for role, content in turns
        ]


def format_conversations(
    turns: DataFrame, template: Template = Template(), turns_per_part: int = 1024
) -> DataFrame:
    """Render canonical turns as rows of ``conv_id``, ``block``, ``part``, ``whole``, ``text`` and ``loss_spans``.

    A conversation with at most ``turns_per_part`` turns, all numbered in ``[0, turns_per_part)``, produces one row
    marked ``whole``. Other conversations are partitioned into blocks by turn number; to reassemble one, concatenate
    its texts ordered by block (nulls last) and part.

    Turns are ordered by ``turn`` (nulls last) and ``place``, with ties broken by role and text. Duplicate rows are kept
    as separate turns. A null role or text becomes an empty string, texts are never truncated or split, and rows with a
    null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    message_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("block"),
        "turn",
        "place",
        *message_cols,
    )
    # A sentinel row with a null role sorts first in block 0 and signals that the conversation has other blocks.
    overflow = turns.where(isnull("turn") | ~col("turn").between(0, turns_per_part - 1))
    rows = rows.unionByName(
        overflow.select("conv_id", lit(0).alias("block")).distinct(),
        allowMissingColumns=True,
    )
    sort_keys = [
        "conv_id",
        "block",
        isnotnull("role"),
        asc_nulls_last("turn"),
        "place",
        "role",
        "text",
    ]
    sorted_turns = (
        rows.repartition("conv_id", "block")
        .sortWithinPartitions(*sort_keys)
        .drop("turn", "place")
    )

    def render_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            first_row = next(block_rows)
            has_sentinel = first_row["role"] is None
            messages = map(
                itemgetter("role", "text"),
                block_rows if has_sentinel else chain([first_row], block_rows),
            )
            for part, (chunk, next_chunk) in enumerate(
                pairwise(chain(batched(messages, turns_per_part), [None]))
            ):
                is_whole = block == 0 and part == 0 and not (has_sentinel or next_chunk)
                yield conv_id, block, part, is_whole, *template.render(chunk)

    return _map_ordered_partitions(sorted_turns, render_parts, PART_FIELDS)


def read_back(parts: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations and compute per-conversation digests for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Conversations marked ``whole`` are hashed without a shuffle. SHA-256 is
    sequential, so the parts of any other conversation are shuffled to one task, which streams them in order without
    holding them all in memory.
    """
    sort_keys = ["conv_id", asc_nulls_last("block"), "part"]
    sorted_parts = (
        parts.where(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
    )

    def hash_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conversation:
                formatted_chars += len(part["text"])
                for role, text in template.parse(part["text"]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in part["loss_spans"]:
                    text = template.unescape(part["text"][span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def compute_digests(rows: DataFrame) -> DataFrame:
        return _map_ordered_partitions(
            rows.select("conv_id", "text", "loss_spans"), hash_parts, DIGEST_FIELDS
        )

    return compute_digests(parts.where(col("whole"))).union(
        compute_digests(sorted_parts)
    )


def _map_ordered_partitions(
    sorted_rows: DataFrame,
    map_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's rows in order. It must yield ``conv_id`` and the ``fields_ddl`` fields."""
    schema = StructType(
        [sorted_rows.schema["conv_id"], *StructType.fromDDL(fields_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            map_fn(row for batch in batches for row in batch.to_pylist()),
            OUTPUT_BATCH_ROWS,
        ):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return sorted_rows.mapInArrow(map_partition, schema)


# --- Unoptimized reference implementation in DuckDB SQL ---------------------------------------------------------------

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        if(speaker = 'assistant', said, '') AS trained
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn, speaker, said)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY turn, speaker, said)) AS loss_sha256,
    sum(length(regexp_replace(speaker || ' ' || said, '\\|<turn>|<says>|</turn>', '..', 'g'))
        - length(' ') + length('<turn><says></turn>'))::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id"""
